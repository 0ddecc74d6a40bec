"""Column expressions: JSON checks and paths, text conversions."""
