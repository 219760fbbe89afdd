"""Reading and writing: Parquet tables, delimited and text files, JSON, JDBC stores, documents."""
