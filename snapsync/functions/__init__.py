"""Column expressions for cell values, fingerprints, comma-separated lists, text and vectors."""
