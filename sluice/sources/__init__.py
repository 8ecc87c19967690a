"""Sources and sinks: input folders, catalog tables and upserted Parquet tables."""
