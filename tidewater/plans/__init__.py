"""End-to-end jobs over the raw tables, each taking (spark, folder)."""
