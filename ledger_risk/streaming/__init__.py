"""Structured Streaming jobs that update tables incrementally.

Ledger rows can arrive weeks late and must not be dropped, so no job sets a watermark. Writes are
idempotent by batch ID, which together with the stream's checkpoint gives exactly-once semantics
across restarts.
"""
