"""Relational building blocks: filters, joins, aggregates, profiling and checks."""
