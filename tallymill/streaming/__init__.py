"""Streaming jobs that update a stored table after each micro-batch.

Late data is never dropped, so there are no watermarks. Per-order state is kept in the stored
table, and Spark's state store holds at most one row per day or month. Reprocessing a micro-batch
after a restart is idempotent, which gives exactly-once results.
"""
