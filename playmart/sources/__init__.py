"""Data sources: reading, parsing and validating raw JSON files, and reading directories of Parquet tables."""
