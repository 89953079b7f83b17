"""Structured Streaming jobs: file-arrival loads, event appends, address enrichment and running totals."""
