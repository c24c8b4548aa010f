"""Subscription level history per user, as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, zeroifnull

from playmart.functions.columns import floor_div
from playmart.functions.epoch import DAY_MS, HOUR_MS, to_timestamp
from playmart.operators.joins import lookup_join
from playmart.operators.running import preceding, following, with_running_aggregates
from playmart.scratch import materialize, scratch_table
from playmart.star.events import user_events
from playmart.warehouse import TableSpec

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    primary_key=("user_id", "version"),
)


def level_history(events: DataFrame) -> DataFrame:
    """Build contiguous validity periods for each user's subscription level. The current period is open-ended."""
    changes = materialize(get_level_changes(events))
    aggregates = {"older": preceding(F.sum, lit(1)), "until": following(F.min, "ts")}
    return with_running_aggregates(
        changes, ["user_id"], "ts", DAY_MS, **aggregates
    ).select(
        "user_id",
        (zeroifnull("older") + 1).cast("int").alias("version"),
        "level",
        to_timestamp("ts").alias("valid_from"),
        to_timestamp("until").alias("valid_to"),
        isnull("until").alias("is_current"),
    )


def get_level_changes(events: DataFrame) -> DataFrame:
    """Return each `ts` at which a user's `level` changes. `previous_level` is null for the user's first row."""
    previous = preceding(F.max, struct("ts", "level"))
    return (
        with_running_aggregates(
            materialize(_get_candidate_changes(events)),
            ["user_id"],
            "ts",
            DAY_MS,
            previous=previous,
        )
        .select("user_id", "ts", "level", col("previous.level").alias("previous_level"))
        .filter("level IS DISTINCT FROM previous_level")
    )


def _get_candidate_changes(events: DataFrame) -> DataFrame:
    """Return the level at each timestamp where it may have changed, breaking ties by the maximum level.

    Nearly every (user, hour) group has a single level and can be reduced to its earliest timestamp, so
    only events from the few hours with multiple levels are shuffled.
    """
    hour_key = ["user_id", "hour"]
    level_events = user_events(events).filter("level IS NOT NULL")
    levels = level_events.select(
        "user_id", "ts", "level", floor_div("ts", HOUR_MS).alias("hour")
    )
    hourly_df = materialize(
        levels.groupBy(*hour_key, "level")
        .agg(F.min("ts").alias("ts"))
        .groupBy(*hour_key)
        .agg(
            F.min("ts").alias("ts"),
            F.max("level").alias("level"),
            count("*").alias("levels"),
        )
    )
    multi_level_df = lookup_join(
        levels,
        scratch_table(hourly_df.filter("levels > 1").select(*hour_key)),
        hour_key,
        "semi",
    )
    levels_by_ts = multi_level_df.groupBy("user_id", "ts").agg(
        F.max("level").alias("level")
    )
    return (
        hourly_df.filter("levels = 1")
        .select("user_id", "ts", "level")
        .unionByName(levels_by_ts)
    )
