"""Structured Streaming jobs: landing-feed ingest, score monitor, level counts.

Each job writes micro-batch results with ``foreachBatch`` into a versioned
table (one folder per batch id) below the shared checkpoint folder.
Merges are idempotent and order-independent, so a batch that Spark replays
after a failure rewrites the same version and nothing is counted twice.
"""
