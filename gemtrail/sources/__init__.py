"""Readers and writers: NDJSON event files, the location cache, CSV sheets and tables."""
