"""Audience activity, engagement and retention metrics.

Plays are pre-aggregated by user and day or month, so the date range bounds the size of each per-user group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    grouping_id,
    hour,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
    year,
    zeroifnull,
)

from playmart.functions.columns import weighted_mode
from playmart.functions.epoch import date_of, month_start, epoch_ms_or_null, to_date
from playmart.functions.text import is_mobile
from playmart.operators.joins import lookup_join
from playmart.star import fact
from playmart.star.dimensions import with_calendar_units

# Rolling window sizes for the active-user counts, in days.
ACTIVITY_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def count_plays_by_weekday_and_hour(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count fact rows and listeners by the weekday and hour of the time dimension.

    Time attributes depend only on the dimension key, so they are derived inline to avoid a join.
    """
    fact_row_count = col("song_rows") * col("artist_rows")
    return (
        with_calendar_units(fact.with_match_counts(fact.plays(events), songs, artists))
        .filter("song_rows IS NOT NULL AND artist_rows IS NOT NULL")
        .groupBy("weekday", "hour")
        .agg(
            F.sum(fact_row_count).alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def build_plays_cube(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays and listeners by month, level, gender and mobile use, with all subtotals.

    `rolled_up` is the grouping id, with one bit per rolled-up attribute. It distinguishes subtotals from real nulls.
    """
    cube_cols = ("month", "level", "gender", "is_mobile")
    enriched = songplays.withColumns(
        {"month": month_start("start_time"), "is_mobile": is_mobile("user_agent")}
    )
    per_user = enriched.groupBy("user_id", "month", "level", "is_mobile").count()
    genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    return (
        per_user.join(genders, "user_id", "left")
        .cube(*cube_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
        .select("rolled_up", *cube_cols, "plays", "listeners")
    )


def summarize_user_listening(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each user's plays, minutes, distinct song and artist counts, and top song, artist and hour."""
    group_cols = ("song_id", "artist_id", "hour")
    counts = (
        songplays.withColumn("hour", hour("start_time"))
        .groupingSets(
            [["user_id", name] for name in group_cols], "user_id", *group_cols
        )
        .agg(count("*").alias("count"))
    )
    durations = songs.groupBy("song_id").agg(
        (F.max("duration") / 60).alias("song_minutes")
    )
    return (
        lookup_join(counts, durations, ["song_id"], "left")
        .groupBy("user_id")
        .agg(
            F.sum(when(isnotnull("hour"), col("count"))).alias("plays"),
            count("song_id").alias("songs"),
            count("artist_id").alias("artists"),
            zeroifnull(F.sum(col("count") * col("song_minutes"))).alias("minutes"),
            *(weighted_mode(name, "count").alias(f"top_{name}") for name in group_cols),
        )
    )


def count_active_users(songplays: DataFrame) -> DataFrame:
    """Count daily, rolling 7-day and rolling 28-day active users for every day.

    On any day, a user is counted only through their most recent active day. Each active day therefore
    covers the days until the user's next one, which turns the distinct counts into plain sums.
    """
    days_to_next = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    age, user_count = col("age"), col("count")
    counts = (
        _get_listening_days(songplays)
        .withColumn("covers", least(days_to_next, lit(max(ACTIVITY_WINDOWS.values()))))
        .groupBy("day", "covers")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            *(
                F.sum(when(age < days, user_count)).alias(name)
                for name, days in ACTIVITY_WINDOWS.items()
            )
        )
    )
    first_day, last_day = (
        unix_date(date_of(agg_fn("start_time"))) for agg_fn in (F.min, F.max)
    )
    date_spine = songplays.select(
        explode(sequence(first_day, last_day)).alias("number")
    )
    return (
        date_spine.select(date_from_unix_date("number").alias("day"))
        .join(counts, "day", "left")
        .fillna(0)
    )


def compute_listening_streaks(songplays: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive listening days and find the longest. Ties go to the earliest."""
    # Gaps and islands: the epoch day minus the row number is constant within a streak.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    return (
        _get_listening_days(songplays)
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(count("*").alias("days"), F.min("day").alias("first_day"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            weighted_mode("first_day", "days").alias("longest_start"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention for each registration-month cohort."""
    registration_month = month_start(
        to_date(floor(F.min(epoch_ms_or_null("registration"))))
    )
    users = (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", month_start(to_date(epoch_ms_or_null("ts"))).alias("month"))
        .agg(registration_month.alias("registered"))
        .groupBy("user_id")
        .agg(
            F.min("registered").alias("cohort_month"),
            collect_list("month").alias("months"),
        )
        .filter("cohort_month IS NOT NULL")
    )
    # Emit one extra row per user with a null month; counting those rows gives the cohort size.
    month = explode(array_append("months", lit(None).cast("date")))
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        users.withColumn("month", month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .filter("months_since >= 0")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def _get_listening_days(songplays: DataFrame) -> DataFrame:
    return songplays.select("user_id", date_of("start_time").alias("day")).distinct()
