"""Prune a frequency table to fit a model of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2

STEPS_PER_DOUBLING = 8


def filter_most_frequent(df: DataFrame, frequency: Column, max_rows: int) -> DataFrame:
    """Filter on `frequency`, which must be positive, using the lowest threshold that keeps at most `max_rows` rows.

    The threshold comes from a logarithmic histogram of a few hundred bins, so the rows need no sort
    and those with equal frequency are kept or dropped together.
    """
    frequency_bin = floor(log2(frequency) * STEPS_PER_DOUBLING)
    cumulative_count = 0
    for bin_index, count in sorted(
        df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > max_rows:
            return df.filter(frequency_bin > bin_index)
    return df
