"""Structured Streaming jobs: order upserts, running aggregates, landed-file ingestion."""
