"""Stored tables that are updated incrementally from batches of the log.

Each class has ``apply(events, batch_id)``. Batch ids start at 0, and batch 0 is the initial
historical load. After each batch, ``read()`` matches a full rebuild over all batches. ``apply`` is
idempotent: replaying a completed batch id is a no-op, and replaying an interrupted one finishes
the remaining work. The streaming jobs call the same method with their micro-batch ids.
"""
