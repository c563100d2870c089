"""Structured Streaming jobs over snapshot rows landed as files in ingest order.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` sinks that are idempotent per micro-batch: a batch replayed
after a failure or restart overwrites its own output instead of adding to it.
"""
