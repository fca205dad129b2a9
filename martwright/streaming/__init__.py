"""Structured Streaming jobs that keep bronze, silver and mart tables up to date.

They use no watermarks, because duplicates and updates must be handled however late they arrive.
Deduplication state is one hash per key in the on-disk state store, and results are written to tables.
"""
