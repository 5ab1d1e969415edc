"""Structured Streaming jobs over the message feed and the filing ledger.

Each message feed is a stream whose per-key state is an order-insensitive aggregate (``max``,
``min``, distinct rows), so redeliveries, duplicates and late arrivals never
change a result and no watermark has to drop data. Sinks are idempotent
``foreachBatch`` writes under a checkpoint, so a restarted query resumes
without double counting.
"""
