"""Structured Streaming jobs that accept arbitrarily late data and count each row exactly once.

A watermark would drop late rows, and deduplicating without one would keep every key in the state
store indefinitely. Instead, an ingestion query appends new rows to a landing table, deduplicating
against only the affected day partitions, and downstream queries aggregate that table as a stream.
Their state holds one entry per day or window.
"""
