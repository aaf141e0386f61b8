"""Writers: partitioned Parquet, CSV, JSON documents and relational tables."""
