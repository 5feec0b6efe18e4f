"""Structured Streaming jobs over landed feeds.

Each job reads a landing folder as a file stream and hands every micro-batch
to the same idempotent batch step the batch jobs use (``foreachBatch``): a
replayed batch rewrites the same partitions with the same rows, so a restart
from the checkpoint neither loses nor doubles rows.
"""
