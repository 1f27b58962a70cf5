"""Readers, landing (ingest) and table writers."""
