"""Column expressions for text, dates and times, monetary amounts, identifiers and encryption."""
