"""Structured Streaming jobs: running usage totals and de-duplicated call ingest."""
