"""Structured Streaming jobs.

Events can arrive weeks late and must still be processed, so watermarks cannot be used to evict state.
The jobs therefore keep state in warehouse tables partitioned by week rather than on the executors,
and each micro-batch reads and rewrites only the affected partitions. Every commit records its
micro-batch ID, so replaying a batch after a restart is idempotent.
"""
