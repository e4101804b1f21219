"""Readers and writers: Parquet tables, versioned folders, relational databases and Kafka."""
