"""Column expressions for UTC calendar fields, numeric parsing, hash keys and text normalization."""
