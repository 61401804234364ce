"""Detection rules. Each takes DataFrames and a range of run dates, and returns its alerts."""
