"""Structured Streaming jobs over a directory where feed files arrive.

Every job reads the directory with the file source under a declared schema, keeps its progress
in a checkpoint folder and writes through a sink that makes a replayed micro-batch harmless:
Spark's exactly-once file sink for appends, and per-batch folders that a replay overwrites for
statistics and upserts. Results are then read back as ordinary tables.
"""
