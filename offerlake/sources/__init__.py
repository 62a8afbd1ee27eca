"""Sources and sinks: parquet tables, landed snapshot files, CSV and JSON Lines."""
