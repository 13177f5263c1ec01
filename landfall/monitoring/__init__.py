"""Ingestion health reports covering landed files, ingest runs and table commits."""
