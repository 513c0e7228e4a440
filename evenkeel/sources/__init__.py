"""Table sources and stores: Parquet, relational databases, the Spark catalog and text files."""
