"""Incremental forms: ingest, running counts, record upserts and the maintained similarity join."""
