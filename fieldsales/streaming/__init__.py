"""Structured Streaming jobs: continuous ingest, landing throughput and incremental summary refresh."""
