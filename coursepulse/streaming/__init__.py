"""Structured Streaming jobs over sale events and user-activity logs.

Sources are the sales topic (Kafka) or, offline, a folder of Parquet files with
the same message columns.  Appends use Spark's file sink, whose commit log
makes restarts exactly-once; aggregates keep their state in the checkpoint;
the MTD mart is maintained per micro-batch in stored tables.
"""
