"""Structured Streaming versions of the jobs.

Each takes a streaming DataFrame and a warehouse, and returns the started query. Checkpoints are stored in the
warehouse, and micro-batch writes are idempotent. Billing corrections can arrive arbitrarily late,
so no stream uses a watermark or Spark's state store; all state is kept in partitioned tables.
"""
