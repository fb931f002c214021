"""Incremental jobs on Structured Streaming: each keeps its progress in a checkpoint
folder and writes idempotently by batch id, so a restart neither loses nor repeats
work."""
