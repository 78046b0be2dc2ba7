"""Structured Streaming jobs over the event and transaction logs.

Streams are file sources read with the declared schemas. Stateful work that
must be exact whatever the arrival pattern (first arrivals, day recomputes,
merges) runs in ``foreachBatch`` against stored tables; every write of a
micro-batch is keyed by its batch id, so a batch replayed after a failure
rewrites the same output instead of adding to it.
"""
