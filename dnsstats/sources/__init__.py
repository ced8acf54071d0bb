"""Sources and sinks: Parquet tables, capture files, ranking text files."""
