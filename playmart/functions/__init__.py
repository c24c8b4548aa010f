"""Column functions composed from Spark built-ins. Like the built-ins, they accept columns or column names."""
