"""ledgerflow: lending-protocol analytics over a chain event log, on Spark.

The package decodes raw contract events (positional binary ``keys`` and
``data`` arrays) into typed tables, enriches them with senders, token prices,
pools, liquidators and interest accumulators, aggregates them into daily
per-user lending activity and keeps the results in merged, date-partitioned
tables. Everything is a ``DataFrame -> DataFrame`` function on built-in Spark
operators, so Catalyst plans the work and it scales with the cluster.
"""

from ledgerflow.config import DEFAULT_CONFIG, MAINNET_CONFIG, PayloadLayout, ProtocolConfig

__all__ = ["DEFAULT_CONFIG", "MAINNET_CONFIG", "PayloadLayout", "ProtocolConfig"]
