"""Structured Streaming jobs over the till-line feed.

Deliveries land as Parquet files in a folder; each stream reads them with the
declared schema, keeps its progress in a checkpoint, and writes sinks that a
restart can repeat without loss or doubles.
"""
