"""Structured Streaming jobs that keep stored tables up to date.

Restatements and events can arrive arbitrarily late. A watermark would drop the late data these
jobs must apply, and without one the state store would grow unbounded. State that grows with the
data is therefore kept in partitioned tables, and each micro-batch touches only the affected
partitions. Every step is idempotent, so reprocessing a batch after a restart changes nothing.
"""
