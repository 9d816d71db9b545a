"""Table I/O and storage: feeds, CSV, versioned Parquet tables, logs and scratch space."""
