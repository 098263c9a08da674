"""Jobs over a folder of stored tables, one per analysis, with DuckDB statements of their results."""
