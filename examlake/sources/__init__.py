"""Sources and sinks: named tables, landing lines, CSV and Parquet files, the catalog."""
