"""Service load and error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    stack,
    when,
)

from playmart.functions.columns import floor_div, floor_to, weighted_mode
from playmart.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    to_date,
    to_timestamp,
    truncate_ms_to_second,
)
from playmart.star.events import PLAY_PAGE, SESSION_KEY, on_page, timed_events

FIRST_ERROR_STATUS = 400


def compute_peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the first second it was reached.

    Uses a sweep line: each play emits +1 at its start and -1 at its end. Plays that cross midnight emit
    another +1 at midnight, so each day is an independent window partition with at most one row per second.
    """
    length, start, end, midnight = map(col, ("length", "starts", "ends", "midnight"))
    plays = (
        timed_events(events)
        .filter(on_page(PLAY_PAGE) & (length > 0) & (length <= DAY_MS // SECOND_MS))
        .select(*SESSION_KEY, "ts", length)
        .distinct()
        .withColumn("starts", truncate_ms_to_second("ts"))
        .withColumns(
            {
                "ends": start + ceil(length) * SECOND_MS,
                "midnight": floor_to(start, DAY_MS) + DAY_MS,
            }
        )
    )
    inc, dec = lit(1), lit(-1)
    deltas = stack(
        lit(3),
        start,
        inc,
        when(end > midnight, midnight),
        inc,
        nullif(end, midnight),
        dec,
    )
    return (
        plays.select(deltas.alias("ms", "change"))
        .filter("ms IS NOT NULL")
        .groupBy("ms")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", to_date("ms"))
        .withColumn(
            "playing", F.sum("change").over(Window.partitionBy("day").orderBy("ms"))
        )
        .groupBy("day")
        .agg(
            F.max("playing").alias("peak_plays"),
            to_timestamp(weighted_mode("ms", "playing")).alias("peak_at"),
        )
    )


def detect_error_spikes(
    events: DataFrame, baseline_hours: int = 168, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Compare each hour's error rate with a trailing baseline and flag spikes.

    Hours are grouped into buckets of `baseline_hours`. Each hour is also replicated into the next bucket,
    so every window sees its full baseline without requiring an unpartitioned window.
    """

    def multiply_as_decimal(left_col: str, right_col: str) -> Column:
        return col(left_col).cast("decimal(19, 0)") * col(right_col)

    bucket = floor_div("hour", baseline_hours) + col("lent")
    baseline_window = (
        Window.partitionBy(bucket).orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    exceeds_threshold = (
        multiply_as_decimal("errors", "past_requests")
        > multiply_as_decimal("past_errors", "requests") * factor
    )
    return (
        timed_events(events)
        .filter("status IS NOT NULL")
        .groupBy(floor_div("ts", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("requests"),
            count_if(col("status") >= FIRST_ERROR_STATUS).alias("errors"),
        )
        .withColumn("lent", explode(lit([0, 1])))
        .withColumns(
            {
                f"past_{name}": F.sum(name).over(baseline_window)
                for name in ("errors", "requests")
            }
        )
        .filter("lent = 0")
        .select(
            to_timestamp(col("hour") * HOUR_MS).alias("hour_start"),
            "requests",
            "errors",
            (col("past_errors") / col("past_requests")).alias("baseline_rate"),
            (exceeds_threshold & (col("errors") >= min_errors))
            .eqNullSafe(True)
            .alias("is_spike"),
        )
    )
