"""Structured Streaming jobs: latest revision per paper (``latest``), hourly
element arrivals (``arrivals``) and ingest of landed elements (``ingest``);
shared sources, idempotent batch sinks and runners live in ``common``."""
