"""Structured Streaming versions of the recurring jobs.

Exports and polls can arrive weeks late and must not be dropped, so no watermark could safely evict
Spark's built-in state. Each stream instead stores its state in warehouse tables partitioned by
period, and a micro-batch reads and rewrites only the affected partitions. Batches are idempotent,
which together with Spark's checkpointed offsets gives exactly-once results.
"""
