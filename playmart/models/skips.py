"""Predict whether a listener will skip the song that has just started."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, ln, log1p, xxhash64, zeroifnull

from playmart.analytics.sessions import flag_skips
from playmart.functions.epoch import midnight_ms
from playmart.models.evaluation import ModelRun, roc_metrics
from playmart.models.logistic import fit_logistic_regression
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize, materialize_with_metrics, scratch_table
from playmart.star.events import (
    CREDIT_KEY,
    PLAY_PAGE,
    SESSION_KEY,
    on_page,
    session_events,
)

# Pseudo-count of plays that smooths per-user and per-song skip rates toward the global rate.
PRIOR_PLAYS = 10


def skip_prediction(events: DataFrame, cutoff: date) -> ModelRun:
    """Predict the skip probability of plays on or after the cutoff, using user and song skip rates from before it."""
    cutoff_ms = midnight_ms(cutoff)
    aggregates = {
        "skips": zeroifnull(F.sum("skip")),
        "stays": zeroifnull(F.sum("stay")),
    }
    plays, global_stats = materialize_with_metrics(
        scratch_table, _label_plays(events, cutoff_ms), **aggregates
    )
    global_rate = (global_stats["skips"] + 1) / (
        global_stats["skips"] + global_stats["stays"] + 2
    )

    enriched_plays = plays
    features = [col("paid"), log1p("length")]
    for key in ("user_id", "track"):
        key_stats = plays.groupBy(key).agg(
            *(expr.alias(f"{key}_{name}") for name, expr in aggregates.items())
        )
        enriched_plays = lookup_join(enriched_plays, scratch_table(key_stats), [key])
        features.append(_log_odds_of_skip(key, global_rate))

    probability = fit_logistic_regression(
        enriched_plays.filter("is_known"), features, "skipped", shrinkage=0.001
    )
    holdout_plays = enriched_plays.filter(col("ts") >= cutoff_ms)
    scored = materialize(
        holdout_plays.select(
            *SESSION_KEY, "ts", probability.alias("probability"), "skipped"
        )
    )
    return ModelRun(scored, roc_metrics(scored, "skipped"))


def _label_plays(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Label each play as skipped or not. It counts toward `skip` or `stay` only if the next play began before the cutoff."""
    deduplicated_plays = (
        session_events(events)
        .filter(on_page(PLAY_PAGE))
        .groupBy(*SESSION_KEY, "ts")
        .agg(
            F.max("length").alias("length"),
            F.max(xxhash64(*CREDIT_KEY)).alias("track"),
            bool_or(col("level").eqNullSafe("paid")).cast("int").alias("paid"),
        )
    )
    is_known = col("next_ts") < cutoff_ms
    skipped = col("skipped")
    indicators = {
        "skip": (is_known & skipped).cast("int"),
        "stay": (is_known & ~skipped).cast("int"),
    }
    return (
        flag_skips(deduplicated_plays)
        .withColumns({"is_known": is_known, **indicators})
        .drop("next_ts")
    )


def _log_odds_of_skip(key: str, global_rate: float) -> Column:
    """Return the smoothed leave-one-out log-odds of a skip for `key`.

    To avoid target leakage, a training play is excluded from its own counts, just as a holdout play is.
    """
    skips = col(f"{key}_skips") - col("skip") + PRIOR_PLAYS * global_rate
    non_skips = col(f"{key}_stays") - col("stay") + PRIOR_PLAYS * (1 - global_rate)
    return ln(skips / non_skips)
