"""Idempotent, resumable batch jobs that update stored tables incrementally."""
