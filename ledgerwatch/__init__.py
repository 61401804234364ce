"""PySpark account fraud analytics for savings banks."""
