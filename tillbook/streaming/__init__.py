"""Incremental processing with Structured Streaming.

Every micro-batch writes only idempotent results: ledger rows are appended
with an anti-join on their key, and everything else is written into a
partition named by the batch id (replaced if the batch runs again). A query
stopped at any point and restarted from its checkpoint therefore neither loses
nor repeats rows.
"""
