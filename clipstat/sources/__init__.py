"""Sources and sinks: Parquet tables, JDBC, SQL dump text, table loads, report output."""
