"""Structured Streaming jobs built from the batch operators.

Each job reads a topic as a stream, applies the same DataFrame operators the
batch jobs use, and writes every micro-batch idempotently (one folder per batch
id, overwritten on replay), so a restart from the checkpoint neither loses nor
repeats output.
"""
