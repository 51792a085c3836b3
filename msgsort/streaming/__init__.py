"""Structured Streaming jobs: scoring requests, keeping the clean tables and overview current,
and counting requests per hour.

Every stream keeps a checkpoint and writes each micro-batch through
``foreachBatch`` into its own ``batch_id=<n>`` folder, replacing that folder
if the batch is replayed after a failure.  Together with the checkpoint this
makes restarts exactly-once: no batch is lost and none is counted twice.
"""
