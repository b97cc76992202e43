"""Schemas, table readers and writers, landed-file ingestion and table layout."""
