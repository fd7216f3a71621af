"""Table sources and sinks: Parquet extracts, the dataset folder and JDBC."""
