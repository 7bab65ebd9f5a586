"""Streaming jobs that incrementally update stored results as legs, updates and files arrive.

All jobs accept arbitrarily late data, and their results don't depend on batching or arrival order.
Each is a ``StreamJob`` that can be started on any streaming source. The ``stream_*`` functions
replay a stored table through a job to backfill its result.
"""
