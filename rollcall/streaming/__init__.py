"""Structured Streaming jobs.

All state is kept in Spark's state store. Spark's stateful operators cannot emit retractions, so
jobs that need them run the batch operators on each micro-batch together with the stored rows of
the affected keys; see :mod:`rollcall.streaming.state`. All processing stays in the JVM, and hot
keys are pre-aggregated or sliced rather than sent to a single task.

Every ``start`` function returns the running :class:`~pyspark.sql.streaming.StreamingQuery`.
"""
