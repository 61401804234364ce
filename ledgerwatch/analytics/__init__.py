"""Full-history analytics: case lists, backtests, data quality checks and ML models."""
