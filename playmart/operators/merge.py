"""Upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Merge two tables that each have one row per key. A source row overwrites all attributes, even with nulls.

    The `action` column records whether a row was inserted, updated or left unchanged.
    """
    payload = struct(*attributes)
    joined = target.select(*keys, payload.alias("old")).join(
        source.select(*keys, payload.alias("new")), list(keys), "full"
    )
    old = col("old")
    merged = coalesce("new", "old")
    action = (
        when(old.isNull(), "inserted")
        .when(merged == old, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumns({"merged": merged, "action": action}).select(
        *keys, "merged.*", "action"
    )
