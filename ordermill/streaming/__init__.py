"""Structured Streaming jobs over arriving shop data.

Each job reads a table folder (or file pattern) as a file stream, keeps its state
in a checkpoint folder, and writes results from ``foreachBatch`` idempotently, so
a restart resumes after the last committed micro-batch without counting rows twice.
"""
