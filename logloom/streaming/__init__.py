"""Structured Streaming jobs: per-batch counts, running totals, sliding windows and region ETL.

Every job takes a streaming DataFrame, so the same code runs on a Kafka topic, a socket, or a
folder of files replayed batch by batch. State and progress live in the ``checkpoint`` folder
given to each job: after a stop, a restart from it resumes where the last committed batch ended,
with state intact and no input counted twice. A stateful query keeps the number of state
partitions it started with (``spark.sql.shuffle.partitions`` at its first start), so size that
setting for the expected key count before a query's first run.
"""
