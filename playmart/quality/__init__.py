"""Data quality checks for raw input, staging tables, key constraints and catalog matching."""
