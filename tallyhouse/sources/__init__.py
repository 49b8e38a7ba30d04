"""I/O for raw Parquet and CSV tables, point-of-sale exports and published table stores."""
