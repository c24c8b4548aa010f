"""Per-user sessionization and advert attribution, with support for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from playmart.functions.columns import floor_div
from playmart.functions.epoch import DAY_MS, MINUTE_MS
from playmart.star.events import on_page, play_events, user_events
from playmart.streaming.job import StreamJob
from playmart.streaming.state import MicroBatchRows, week_of_ms
from playmart.warehouse import Batch, TableSpec, Warehouse, commit_in_order

# A listening spell ends when the gap between plays exceeds this threshold.
INACTIVITY_GAP_MS = 30 * MINUTE_MS
# An upgrade is attributed to the adverts within this lookback window.
ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

# Spells are partitioned by start week. The few that last over a day share a dedicated partition,
# so finding the spell that contains a play does not require scanning all earlier weeks.
_LONG_SPELLS_PARTITION = "long"
LISTENING_SPELLS = TableSpec(
    "listening_spells",
    {"user_id": "bigint", "first_ts": "bigint", "last_ts": "bigint", "plays": "bigint"},
    primary_key=("user_id", "first_ts"),
    partition_by=f"if(last_ts - first_ts > {DAY_MS}, '{_LONG_SPELLS_PARTITION}', {week_of_ms('first_ts')})",
)

ADVERT_CONVERSIONS = TableSpec(
    "advert_conversions",
    {
        "user_id": "bigint",
        "advert_ts": "bigint",
        "upgrade_ts": "bigint",
        "delay_ms": "bigint",
    },
    primary_key=("user_id", "advert_ts", "upgrade_ts"),
)
# State table of the advert and upgrade events processed so far.
FUNNEL_EVENTS = TableSpec(
    "funnel_events",
    {"user_id": "bigint", "ts": "bigint", "page": "string"},
    partition_by=week_of_ms("ts"),
)


def merge_spells(warehouse: Warehouse, plays: DataFrame, batch: Batch) -> None:
    """Sessionize new plays by creating, extending or merging each user's listening spells.

    Plays in the same 30-minute bucket always belong to the same spell and are pre-aggregated into one interval.
    This limits the window input to 96 rows per user per day, regardless of play volume.
    """
    spells = warehouse[LISTENING_SPELLS].current()
    intervals = (
        plays.groupBy("user_id", floor_div("ts", INACTIVITY_GAP_MS))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("plays"),
        )
        .select(*LISTENING_SPELLS.columns)
    )
    incoming = MicroBatchRows.computed_once(intervals, week_of_ms("first_ts"))
    affected_partitions = [*incoming.weeks_around, _LONG_SPELLS_PARTITION]
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spells = (
        spells.read(affected_partitions)
        .unionByName(incoming.rows)
        .withColumn(
            "after_quiet", col("first_ts") - previous_end_ts > INACTIVITY_GAP_MS
        )
        .withColumn("spell", count_if("after_quiet").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
        )
    )
    spells.replace(merged_spells, batch, affected_partitions)


def pair_conversions(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Join adverts to upgrades within the attribution window. Each pair is appended once, when both have arrived."""
    conversions = warehouse[ADVERT_CONVERSIONS]
    history = warehouse[FUNNEL_EVENTS]
    incoming = MicroBatchRows.computed_once(
        events.distinct(), FUNNEL_EVENTS.partition_by
    )
    existing_events = history.read(incoming.weeks_around)
    new_events = incoming.absent_from(existing_events)
    all_events = (
        incoming.narrow(existing_events, ["user_id"])
        .withColumn("is_new", lit(False))
        .unionByName(new_events.withColumn("is_new", lit(True)))
    )

    # Join on time buckets to avoid a Cartesian product of a highly active user's adverts and upgrades.
    time_bucket = floor_div("ts", ATTRIBUTION_WINDOW_MS)
    lookback_buckets = explode(array(time_bucket, time_bucket - 1))
    adverts = all_events.filter(on_page("Advert")).select(
        "user_id", time_bucket, "ts", "is_new"
    )
    upgrades = all_events.filter(on_page("ConfirmUpgrade")).select(
        "user_id", lookback_buckets, "ts", "is_new"
    )
    new_conversions = (
        adverts.toDF("user_id", "slot", "advert_ts", "is_new_advert")
        .join(
            upgrades.toDF("user_id", "slot", "upgrade_ts", "is_new_upgrade"),
            ["user_id", "slot"],
        )
        .filter("is_new_advert OR is_new_upgrade")
        .withColumn("delay_ms", col("upgrade_ts") - col("advert_ts"))
        .filter(col("delay_ms").between(0, ATTRIBUTION_WINDOW_MS))
    )
    # Commit the history last, so that a replay after a partial commit still treats the same events as new.
    commit_in_order(
        conversions.appending(new_conversions, batch),
        history.appending(new_events, batch),
    )


def _filter_funnel_events(events: DataFrame) -> DataFrame:
    return user_events(events).filter(on_page("Advert", "ConfirmUpgrade"))


LISTENING_SPELLS_JOB = StreamJob(
    "listening_spells",
    LISTENING_SPELLS,
    merge_spells,
    ("page", "user_id", "ts"),
    play_events,
)
ADVERT_CONVERSIONS_JOB = StreamJob(
    "advert_conversions",
    ADVERT_CONVERSIONS,
    pair_conversions,
    tuple(FUNNEL_EVENTS.columns),
    _filter_funnel_events,
)
