"""Structured Streaming jobs: order ingest and enrichment, status history, windows and per-minute metrics.

Every stream is checkpointed. Micro-batches write to their own ``batch``
partition with overwrite, so replaying a batch after a failure replaces its
output instead of adding to it; readers resolve the stored tables.
"""
