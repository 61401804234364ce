"""Ingestion of file deliveries and database batches into date-partitioned tables with encrypted identifiers."""
