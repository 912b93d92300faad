"""Structured Streaming jobs: incremental ingestion, running aggregates and refreshes.

Every job takes its source path, output folder and checkpoint folder as arguments and
returns the started ``StreamingQuery``. Progress is kept in the checkpoint, so a stopped job
restarted with the same checkpoint resumes without losing or repeating input. Sinks are
either Spark's file sink (exactly-once through its commit log) or ``foreachBatch`` writers
that replace whole tables or batch-keyed partitions, so a replayed micro-batch changes
nothing.
"""
