"""Structured Streaming loads.

Every query keeps a checkpoint and writes each micro-batch idempotently
(a batch's output replaces whatever an interrupted attempt of the same batch
left behind), so a restart from the checkpoint never double counts.
"""
