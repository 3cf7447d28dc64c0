"""Structured Streaming jobs that ingest files from a drop folder.

State is kept in the warehouse tables rather than a watermarked state store, because a result may arrive years late
and must still be deduplicated. Spark may replay a micro-batch after a restart, so every batch function is
idempotent.
"""
