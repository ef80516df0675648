"""Structured Streaming jobs that update results incrementally.

Deduplication, stream-stream joins and running minimums use Spark's built-in stateful operators.
No watermark is set, because late data must never be dropped. Each micro-batch is then appended or
merged into a table. Both writes are idempotent, so a stream can restart from any point without
losing or duplicating rows.
"""
