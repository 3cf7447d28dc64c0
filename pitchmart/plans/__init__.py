"""Batch jobs that build and maintain a stored warehouse. Each job is idempotent and safe to restart."""
