"""Sources and sinks: Parquet store tables, JDBC snapshot, table writers."""
