"""Data I/O: schema definitions, Parquet, CSV, JDBC and versioned tables."""
