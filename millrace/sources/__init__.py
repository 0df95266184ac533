"""Sources: Parquet tables, Kafka, the state store and file system archives."""
