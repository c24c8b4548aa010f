"""Session-level analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.epoch import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    is_valid_epoch_ms,
    to_timestamp,
)
from playmart.operators.joins import lookup_join
from playmart.operators.running import preceding, following, with_running_aggregates
from playmart.scratch import materialize, scratch_table
from playmart.star.events import (
    CREDIT_KEY,
    ITEMS_PER_BLOCK,
    PLAY_PAGE,
    SESSION_KEY,
    on_page,
    session_events,
    session_items,
)
from playmart.warehouse import TableSpec

SESSIONS = TableSpec(
    "sessions",
    {
        "user_id": "bigint",
        "session_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "events": "bigint",
        "plays": "bigint",
        "entry_page": "string",
        "exit_page": "string",
    },
    primary_key=SESSION_KEY,
)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and return each session's time range, event and play counts, and entry and exit pages."""
    sort_key = struct("ts", "item_in_session", "page")
    return (
        session_events(events)
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            to_timestamp(F.min("ts")).alias("started_at"),
            to_timestamp(F.max("ts")).alias("ended_at"),
            count("*").alias("events"),
            count_if(on_page(PLAY_PAGE)).alias("plays"),
            F.min(sort_key).page.alias("entry_page"),
            F.max(sort_key).page.alias("exit_page"),
        )
    )


def flag_skips(plays: DataFrame) -> DataFrame:
    """Filter to plays with a positive length and a `next_ts` in their session, and add a `skipped` flag.

    End times are not logged, so a play counts as skipped if the next one starts before its midpoint.
    """
    return (
        with_running_aggregates(
            plays, SESSION_KEY, "ts", HOUR_MS, next_ts=following(F.min, "ts")
        )
        .filter("next_ts IS NOT NULL AND length > 0")
        .withColumn(
            "skipped", col("next_ts") - col("ts") < col("length") * (SECOND_MS / 2)
        )
    )


def compute_skip_rates(events: DataFrame) -> DataFrame:
    """Compute how often each song is skipped before its midpoint."""
    plays = (
        session_events(events)
        .filter(on_page(PLAY_PAGE))
        .select(*SESSION_KEY, "ts", *CREDIT_KEY, "length")
        .distinct()
    )
    return (
        flag_skips(plays)
        .dropna(subset=CREDIT_KEY)
        .groupBy(*CREDIT_KEY)
        .agg(count("*").alias("judged"), count_if("skipped").alias("skipped"))
        .withColumn("skip_rate", col("skipped") / col("judged"))
    )


def attribute_song_feedback(events: DataFrame) -> DataFrame:
    """Attribute likes and dislikes, which do not identify a song, to the preceding play in the session."""
    play = when(on_page(PLAY_PAGE), struct("ts", "item_in_session", *CREDIT_KEY))
    plays_and_feedback = session_events(events).filter(
        on_page(PLAY_PAGE, "Like", "Dislike")
    )
    deduped = plays_and_feedback.groupBy(*SESSION_KEY, "ts", "page").agg(
        F.max(play).alias("play")
    )
    return (
        with_running_aggregates(
            deduped, SESSION_KEY, "ts", HOUR_MS, playing=preceding(F.max, "play")
        )
        .filter(~on_page(PLAY_PAGE))
        .select("page", "playing.song", "playing.artist")
        .dropna()
        .groupBy(*CREDIT_KEY)
        .agg(
            count_if(on_page("Like")).alias("likes"),
            count_if(on_page("Dislike")).alias("dislikes"),
        )
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions and their share of all transitions from the source page.

    A null `next_page` marks the end of the session. Transitions across a missing event are unknown and excluded.
    If an item number was logged with several pages, the lexicographically smallest is used.
    """
    views = (
        session_items(events)
        .filter("page IS NOT NULL")
        .groupBy(*SESSION_KEY, "item")
        .agg(F.min("page").alias("page"))
    )
    return (
        with_running_aggregates(
            views,
            SESSION_KEY,
            "item",
            ITEMS_PER_BLOCK,
            next=following(F.min, struct("item", "page")),
        )
        .filter("next IS NULL OR next.item = item + 1")
        .groupBy("page", col("next.page").alias("next_page"))
        .agg(count("*").alias("steps"))
        .withColumn(
            "share", col("steps") / F.sum("steps").over(Window.partitionBy("page"))
        )
    )


def attribute_anonymous_events(
    events: DataFrame, tolerance_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Set `attributed_user_id` on each anonymous event from the nearest signed-in event with the same session id.

    `offset_ms` is the time from the event to its match; both are null if there is no match within `tolerance_ms`.
    Ties go to the later event and then to the smaller user id. Running aggregates avoid a pairwise self-join.
    """
    event_cols = ["session_id", "item_in_session", "ts", "page", "auth"]
    is_matchable = (isnotnull("session_id") & is_valid_epoch_ms("ts")).eqNullSafe(True)
    anonymous = events.filter("user_id IS NULL").select(*event_cols)
    anonymous_session_ids = scratch_table(
        anonymous.filter(is_matchable).select("session_id").distinct()
    )
    signed_in = events.filter(isnotnull("user_id") & is_matchable).select(
        "session_id", "ts", "user_id"
    )
    candidates = lookup_join(
        signed_in, anonymous_session_ids, ["session_id"], "semi"
    ).groupBy("session_id", "ts")

    # Ticks are half milliseconds, so a signed-in event sorts just after an anonymous one with the same timestamp.
    candidate = when(isnotnull("user_id"), struct("ts", "user_id"))
    timeline = (
        anonymous.filter(is_matchable)
        .unionByName(
            candidates.agg(F.min("user_id").alias("user_id")), allowMissingColumns=True
        )
        .withColumn("tick", 2 * col("ts") + isnotnull("user_id").cast("int"))
    )
    neighbour_aggs = {
        "before": preceding(F.max, candidate),
        "after": following(F.min, candidate),
    }
    nearest = when(expr("ts - before.ts < after.ts - ts"), col("before")).otherwise(
        coalesce("after", "before")
    )
    offset = nearest.ts - col("ts")
    within_tolerance = F.abs(offset) <= tolerance_ms
    return (
        with_running_aggregates(
            materialize(timeline), ["session_id"], "tick", HOUR_MS, **neighbour_aggs
        )
        .filter("user_id IS NULL")
        .select(
            *event_cols,
            when(within_tolerance, nearest.user_id),
            when(within_tolerance, offset),
        )
        .toDF(*event_cols, "attributed_user_id", "offset_ms")
        .unionByName(anonymous.filter(~is_matchable), allowMissingColumns=True)
    )


def detect_account_sharing(events: DataFrame) -> DataFrame:
    """Find users with overlapping visits from different locations, where a visit is a session at one location.

    To avoid a self-join, a visit's overlap count is the number of visits that started before it ended, minus those
    that ended before it started. A visit is flagged if its per-user count exceeds its count at the same location.
    """
    visit_key = [*SESSION_KEY, "location"]
    # Ticks are half milliseconds, so visits that only share an endpoint still count as overlapping.
    endpoints = materialize(
        session_events(events)
        .filter("location != ''")
        .groupBy(*visit_key)
        .agg((2 * F.min("ts")).alias("opening"), (2 * F.max("ts") + 1).alias("closing"))
        .unpivot(visit_key, ["opening", "closing"], "end", "tick")
    )
    is_start = col("end") == "opening"
    count_aggs = {
        "opened": preceding(F.sum, is_start.cast("int")),
        "closed": preceding(F.sum, (~is_start).cast("int")),
    }
    overlap_delta = zeroifnull(when(is_start, -col("closed")).otherwise(col("opened")))

    per_user = with_running_aggregates(
        endpoints, ["user_id"], "tick", 2 * HOUR_MS, **count_aggs
    )
    per_user_location = with_running_aggregates(
        endpoints, ["user_id", "location"], "tick", 2 * HOUR_MS, **count_aggs
    )
    return (
        per_user.withColumn("elsewhere", overlap_delta)
        .unionByName(per_user_location.withColumn("elsewhere", -overlap_delta))
        .groupBy(*visit_key)
        .agg((F.sum("elsewhere") > 0).alias("clashes"))
        .groupBy("user_id")
        .agg(
            count("*").alias("visits"),
            count_if("clashes").alias("clashing_visits"),
            count_distinct(when(col("clashes"), col("location"))).alias("locations"),
        )
        .filter("clashing_visits > 0")
    )
