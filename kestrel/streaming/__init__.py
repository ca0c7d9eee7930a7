"""Structured Streaming jobs.

Each job reads a landing folder as a stream and processes micro-batches in
``foreachBatch``.  Per-batch outputs are written to ``.../batch_id=N`` with
overwrite, so a batch replayed after a failure replaces its own output and
never doubles it; the query checkpoint records which batches are done.
"""
