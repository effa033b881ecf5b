"""Structured Streaming jobs: incremental ingest, aggregates and the rating feed.

Every job survives stops and restarts through its checkpoint folder:

* append-only outputs (ingested titles, deduplicated updates) use the file
  sink, whose metadata log makes each micro-batch visible exactly once;
* keyed results (counts per group, rating winners) are stateful streaming
  aggregates whose changed rows are written per micro-batch by
  ``foreachBatch`` into ``batch_id=N`` folders. A replayed batch rewrites its
  own folder with the same rows, so the write is idempotent, and the current
  table is the latest row per key over all batches.
"""
