"""Incremental jobs on Structured Streaming.

Both jobs keep one row per key in an output table.  A streaming aggregation
holds each key's running result in the checkpoint's state store; every
micro-batch emits the keys it changed (update mode) and ``foreachBatch``
appends them to the output table, whose readers take the latest row of each
key.  Replaying a batch after a restart replaces the rows that it wrote, so
nothing is lost or counted twice.
"""
