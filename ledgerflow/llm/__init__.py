"""Operators for preparing language-model training data: filtering, deduplication, tokenization and storage."""
