"""Structured Streaming jobs for ingestion, netting and alerting."""
