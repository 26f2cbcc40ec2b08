"""I/O for Parquet tables, CSV deliveries, the file archive and the shared work folder."""
