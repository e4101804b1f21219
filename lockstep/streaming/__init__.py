"""Structured Streaming implementations of the jobs.

Ordering is based on log positions, never timestamps, so no query uses a watermark, which would
drop valid changes. State is stored in tables that each micro-batch publishes atomically with its
output, so the two remain consistent after a crash.
"""
