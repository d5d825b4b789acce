"""Structured Streaming jobs that update tables incrementally and resume from checkpoints."""
