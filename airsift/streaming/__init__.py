"""Structured Streaming jobs: continuous ingest, loading, rollups, upserts and alerts.

Every stream keeps a checkpoint, so a stopped query resumes where it left off. Sinks
are ``foreachBatch`` writes that are idempotent per batch id (each batch overwrites
only its own folder or the partitions and keys it touches), so a batch replayed after a
failure leaves the output as it was.
"""
