"""Structured Streaming jobs: incremental folds kept as stored, versioned tables.

Each stream aggregates into Spark's fault-tolerant state store and writes the
updated keys of every micro-batch into a versioned table with a keyed upsert.
The version written for a batch is named by its batch id, so a replayed batch
rewrites the same rows, and the checkpoint makes every file count once
across restarts.
"""
