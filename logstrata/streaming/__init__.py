"""Structured Streaming jobs that update tables incrementally.

Log lines can arrive days late, and most of these jobs must not drop any. Without a watermark, Spark's state store
would have to hold the full history in executor memory. The history is therefore stored in partitioned tables, and
each micro-batch is joined with the hourly partitions it affects.
"""
