"""The model dependency graph, and the morning, evening, monthly and backfill jobs that run it."""
