"""End-to-end jobs: ingest each route into staging, then rebuild the curated and mart tables."""
