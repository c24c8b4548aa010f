"""General-purpose, skew-resistant DataFrame operators. None of them sends all rows of a key to a single task."""
