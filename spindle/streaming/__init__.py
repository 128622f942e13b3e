"""Structured Streaming jobs: continuous log ingest, running log reports and the
continuous price-table upsert."""
