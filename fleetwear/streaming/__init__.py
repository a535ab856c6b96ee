"""Structured Streaming jobs: curated-readings ingest and in-service scoring.

Both use ``foreachBatch`` with a checkpoint location, and every micro-batch write is
idempotent, so a restart after a failure neither loses nor repeats rows.
"""
