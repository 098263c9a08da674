"""Writing results: catalog tables and JDBC export."""
