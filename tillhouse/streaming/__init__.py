"""Structured Streaming jobs that update tables incrementally.

Events can arrive days late and must not be dropped, so these jobs set no watermark. Historical rows are stored in
date-partitioned tables, and the state store holds only small per-key aggregates. Each table records its last
committed micro-batch, so writes are idempotent when Spark replays a batch after a restart.
"""
