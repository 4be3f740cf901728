"""Structured Streaming forms of the billing jobs.

The jobs read Kafka-shaped record streams (live topics, or Parquet files of
landed records for replays and tests) and run per micro-batch with
``foreachBatch``. State that a micro-batch hands to the next (open arrival
batches, last batch's survivors, running totals) is written as versioned
Parquet snapshots beside the query checkpoint: batch ``n`` reads only the
snapshot of batch ``n - 1`` and overwrites its own, so a retried batch
produces the same output and a restart resumes where the checkpoint left off.
"""
