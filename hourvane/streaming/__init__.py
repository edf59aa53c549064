"""Structured Streaming jobs.

Jobs in `landing`, `dedup` and `reports` maintain tables and return a `DataStreamWriter`, to which
the caller adds a checkpoint location and a trigger. They keep their state in partitioned tables
rather than a state store, and are idempotent when a micro-batch is replayed. `runs` provides a
stream-stream join with watermark-based state eviction that works with any sink.
"""
