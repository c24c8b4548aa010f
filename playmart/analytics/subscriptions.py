"""Subscription conversion and churn metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from playmart.functions.epoch import month_start, epoch_ms_or_null, to_date, week_start
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize, scratch_table
from playmart.star.events import SESSION_KEY, on_page, session_events, user_events
from playmart.star.level_history import get_level_changes


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count each week's sessions that saw an advert, then opened the upgrade page, and then confirmed."""
    funnel_events = session_events(events).filter(
        on_page("Advert", "Upgrade", "ConfirmUpgrade")
    )
    ts = col("ts")
    sessions = materialize(
        funnel_events.groupBy(*SESSION_KEY)
        .agg(
            F.min(when(on_page("Advert"), ts)).alias("entered"),
            F.max(when(on_page("Upgrade"), ts)).alias("last_opened"),
            F.max(when(on_page("ConfirmUpgrade"), ts)).alias("last_confirmed"),
        )
        .filter("entered IS NOT NULL")
    )
    upgrade_views = funnel_events.filter(on_page("Upgrade")).select(*SESSION_KEY, ts)
    converted_sessions = (
        lookup_join(
            upgrade_views, sessions.filter("last_confirmed >= entered"), SESSION_KEY
        )
        .filter("ts BETWEEN entered AND last_confirmed")
        .select(*SESSION_KEY, lit(True).alias("completed"))
        .distinct()
    )
    return (
        sessions.join(converted_sessions, list(SESSION_KEY), "left")
        .groupBy(week_start(to_date("entered")).alias("week_start"))
        .agg(
            count("*").alias("saw_advert"),
            count_if(col("last_opened") >= col("entered")).alias("opened_upgrade"),
            count("completed").alias("confirmed"),
        )
    )


def count_monthly_movements(events: DataFrame) -> DataFrame:
    """Count users first seen as paid, upgrades, downgrades and month-end paying users for each month.

    Levels are read from the events themselves, so a missing confirmation event does not hide a change. Months
    with no new or changed levels are omitted. The unpartitioned window processes only one row per month.

    Events timestamped before the user's registration come from a clock reset and are excluded. If there are
    any, a row with a null month reports their count as `misdated_events`.
    """
    levels = user_events(events).select(
        "user_id", "ts", "level", epoch_ms_or_null("registration").alias("registration")
    )
    signups = scratch_table(
        levels.groupBy("user_id").agg(F.min("registration").alias("registered"))
    )
    enriched = lookup_join(levels.drop("registration"), signups, ["user_id"])
    is_misdated = (col("ts") < col("registered")).eqNullSafe(True)
    misdated_count = (
        enriched.filter(is_misdated)
        .agg(count("*").alias("misdated_events"))
        .filter("misdated_events > 0")
    )

    is_paid = col("level") == "paid"
    is_first = isnull("previous_level")
    net_gain = col("first_seen_paid") + col("upgrades") - col("downgrades")
    return (
        get_level_changes(enriched.filter(~is_misdated))
        .groupBy(month_start(to_date("ts")).alias("month"))
        .agg(
            count_if(is_paid & is_first).alias("first_seen_paid"),
            count_if(is_paid & ~is_first).alias("upgrades"),
            count_if(col("previous_level") == "paid").alias("downgrades"),
        )
        .withColumn("paid_users", F.sum(net_gain).over(Window.orderBy("month")))
        .unionByName(misdated_count, allowMissingColumns=True)
        .fillna(0)
    )
