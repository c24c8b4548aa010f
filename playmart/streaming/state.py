"""Micro-batch lookups and deduplication against state tables partitioned by week or day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    collect_set,
    expr,
    lit,
    xxhash64,
)

from playmart.functions.epoch import CALENDAR_END_MS, DAY_MS
from playmart.operators.joins import JoinType, fits_broadcast
from playmart.scratch import materialize, materialize_with_metrics, scratch_table

# Maximum number of micro-batch keys to broadcast, at 8 bytes each. Larger batches fall back to a shuffle.
MAX_BROADCAST_KEYS = 5_000_000


def week_of_timestamp(column: str) -> str:
    """Return a `partition_by` expression for the week start (Monday) of a timestamp column."""
    return f"CAST(trunc({_clamped_day_expr(column)}, 'week') AS STRING)"


def week_of_ms(column: str) -> str:
    """Return a `partition_by` expression for the week start (Monday) of an epoch milliseconds column."""
    return week_of_timestamp(day_of_ms(column))


def day_of_ms(column: str) -> str:
    """Return a `partition_by` expression for the date of an epoch milliseconds column."""
    epoch_day = (
        f"CAST(least(greatest({column}, 0), {CALENDAR_END_MS}) div {DAY_MS} AS INT)"
    )
    return _clamped_day_expr(f"date_from_unix_date({epoch_day})")


def _clamped_day_expr(time_expr: str) -> str:
    """Return a date expression clamped to roughly this century, so bad timestamps cannot create unbounded partitions."""
    return f"least(greatest(CAST({time_expr} AS DATE), DATE '1999-12-27'), DATE '2100-01-04')"


@dataclass(frozen=True)
class MicroBatchRows:
    """A micro-batch DataFrame with its row count and, optionally, the week partitions it covers."""

    rows: DataFrame
    count: int
    weeks: Sequence[str] = ()

    @classmethod
    def computed_once(cls, rows: DataFrame, week: str) -> MicroBatchRows:
        """Materialize rows that are expensive to recompute. `week` is a `partition_by` expression."""
        weeks = array_join(collect_set(expr(week)), " ")
        rows, metrics = materialize_with_metrics(
            materialize, rows, count=F.count("*"), weeks=weeks
        )
        return cls(rows, metrics["count"], metrics["weeks"].split())

    @property
    def weeks_around(self) -> list[str]:
        """The batch's week partitions, plus the week before and after each."""
        return sorted(
            {
                str(date.fromisoformat(week) + timedelta(days))
                for week in self.weeks
                for days in (-7, 0, 7)
            }
        )

    def narrow(self, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `stored` with a broadcast semi join on the batch's hashed `keys` to reduce shuffle size.

        This is only an optimization: rows with non-matching keys may remain.
        """
        if self.count > MAX_BROADCAST_KEYS or fits_broadcast(stored):
            return stored
        key_hash = xxhash64(*keys).alias("_key")
        return (
            stored.select("*", key_hash)
            .join(broadcast(self.rows.select(key_hash)), "_key", "semi")
            .drop("_key")
        )

    def absent_from(self, stored: DataFrame) -> DataFrame:
        """Return the distinct batch rows not in `stored`, projected to its columns. The comparison is null-safe.

        Unlike an anti join, this combines duplicates map-side before the shuffle, however many there are.
        """
        return _filter_new_rows(self.rows, self.narrow(stored, stored.columns))

    def sifted_against(self, stored: DataFrame, mark: str | None = None) -> DataFrame:
        """Deduplicate like `absent_from`, but shuffle row hashes first. Suited to wide rows with few duplicates.

        An incoming row with a unique hash is new. The rest are compared on all columns, as hashes may collide.
        `mark` names an optional flag column for rows that were compared, and so shuffled out of their input partitions.
        """

        def with_compared_flag(df: DataFrame, was_compared: bool) -> DataFrame:
            return df.withColumn(mark, lit(was_compared)) if mark else df

        row_hash = xxhash64(*stored.columns).alias("_key")
        counts = (
            self.rows.select(row_hash)
            .union(stored.select(row_hash))
            .groupBy("_key")
            .count()
        )
        dup_hashes, metrics = materialize_with_metrics(
            scratch_table, counts.filter("count > 1").select("_key"), keys=F.count("*")
        )
        if metrics["keys"] > MAX_BROADCAST_KEYS:
            return with_compared_flag(self.absent_from(stored), True)

        def join_dup_hashes(df: DataFrame, how: JoinType) -> DataFrame:
            return (
                df.select(*stored.columns, row_hash)
                .join(broadcast(dup_hashes), "_key", how)
                .drop("_key")
            )

        compared = _filter_new_rows(
            join_dup_hashes(self.rows, "semi"), join_dup_hashes(stored, "semi")
        )
        return with_compared_flag(
            join_dup_hashes(self.rows, "anti"), False
        ).unionByName(with_compared_flag(compared, True))


def _filter_new_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    incoming = rows.select(*stored.columns).withColumn("_is_new", lit(True))
    existing = stored.withColumn("_is_new", lit(False))
    deduplicated = (
        incoming.unionByName(existing)
        .groupBy(*stored.columns)
        .agg(bool_and("_is_new").alias("_is_new"))
    )
    return deduplicated.filter("_is_new").drop("_is_new")
