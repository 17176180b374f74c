"""Structured Streaming jobs that update warehouse tables as orders and changes arrive.

Changes can arrive days late and must not be dropped, so per-order state never expires. It is kept
in Spark's RocksDB state store, where each micro-batch accesses only its own keys. Batch processing
is idempotent, so a job can resume from its checkpoint after any interruption.
"""
