"""Readers and writers: declared-schema scans, CSV uploads and table sinks."""
