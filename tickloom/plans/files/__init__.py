"""Price file ingestion: CSV text, and mixed batches of CSV, Parquet and Feather files."""
