"""Churn and upgrade propensity models.

Features come from the four weeks before a date and labels from the four weeks after it. Each model is
trained on snapshots taken every four weeks whose labels are known by the cutoff, and scores users as of
the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    ln,
    log1p,
    signum,
    zeroifnull,
)

from playmart.functions.columns import floor_div
from playmart.functions.epoch import DAY_MS, midnight_ms, epoch_ms_or_null
from playmart.models.evaluation import ModelRun, roc_metrics
from playmart.models.logistic import fit_logistic_regression
from playmart.scratch import materialize
from playmart.star.events import on_page, user_events

PERIOD_DAYS = 28
# Period 0 starts at the cutoff.
_SCORED_PERIOD = -1
# Pseudo-count added to the denominator of event shares, so that a short visit gives only a weak signal.
_PRIOR_EVENTS = 20

_COUNTED_PAGES = {
    "approvals": ("Like", "AddToList"),
    "setbacks": ("Dislike", "Error"),
    "adverts": ("Advert",),
    "upgrade_views": ("Upgrade",),
    "upgrades": ("ConfirmUpgrade",),
    "closures": ("CloseAccount",),
}


def churn(events: DataFrame, cutoff: date) -> ModelRun:
    """Predict which users who were active in the four weeks before the cutoff will be inactive for the next four."""
    users = _build_user_period_features(events, cutoff).withColumn(
        "churned", isnull("later_upgrades")
    )
    features = [
        *_engagement_features(),
        col("paid_events") / col("events"),
        _smoothed_share("approvals"),
        _smoothed_share("setbacks"),
        signum("closures"),
    ]
    return _fit_and_evaluate(users, features, "churned")


def upgrade_propensity(events: DataFrame, cutoff: date) -> ModelRun:
    """Predict which users who used only the free tier in the four weeks before the cutoff will upgrade in the next four."""
    free_users = _build_user_period_features(events, cutoff).filter(
        "free_events > 0 AND paid_events = 0"
    )
    features = [
        *_engagement_features(),
        log1p("adverts"),
        log1p("upgrade_views"),
        _smoothed_share("upgrade_views"),
    ]
    return _fit_and_evaluate(
        free_users.withColumn("upgraded", zeroifnull("later_upgrades") > 0),
        features,
        "upgraded",
    )


def _engagement_features() -> list[Column]:
    return [
        ln("events"),
        ln("active_days"),
        *map(log1p, ("idle_days", "days_in_last_week", "tenure_days")),
    ]


def _smoothed_share(count_col: str) -> Column:
    return col(count_col) / (col("events") + _PRIOR_EVENTS)


def _fit_and_evaluate(
    users: DataFrame, features: Sequence[Column], label_col: str
) -> ModelRun:
    period = col("period")
    # A period that ends before the user registered is caused by a clock reset and has no valid label.
    training_data = users.filter((period < _SCORED_PERIOD) & col("is_registered"))
    probability = fit_logistic_regression(
        training_data, features, label_col, shrinkage=0.02
    )
    scored = users.filter(period == _SCORED_PERIOD).select(
        "user_id", probability.alias("probability"), label_col
    )
    return ModelRun(scored, roc_metrics(scored, label_col))


def _build_user_period_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate features per user and period, for every period before the cutoff and the first one after it.

    `later_upgrades` counts the upgrades in the next period, and is null if the user was inactive in it.
    """
    cutoff_ms = midnight_ms(cutoff)
    period_ms = PERIOD_DAYS * DAY_MS
    ts = col("ts")
    period_end = (col("period") + 1) * period_ms + cutoff_ms
    # Bitmask of the user's active days, with the last day of the period in the least significant bit.
    active_days_mask = bit_or(call_function("shiftleft", lit(1), "days_before_end"))
    tenure = (period_end - F.min(epoch_ms_or_null("registration"))) / DAY_MS
    next_period_window = (
        Window.partitionBy("user_id").orderBy("period").rangeBetween(1, 1)
    )
    return materialize(
        user_events(events)
        .filter(ts < cutoff_ms + period_ms)
        .withColumn("period", floor_div(ts - cutoff_ms, period_ms))
        .withColumn(
            "days_before_end", floor_div(period_end - 1 - ts, DAY_MS).cast("int")
        )
        .groupBy("user_id", "period")
        .agg(
            count("*").alias("events"),
            *(
                count_if(col("level") == level).alias(f"{level}_events")
                for level in ("free", "paid")
            ),
            *(
                count_if(on_page(*pages)).alias(name)
                for name, pages in _COUNTED_PAGES.items()
            ),
            bit_count(active_days_mask).alias("active_days"),
            bit_count(active_days_mask.bitwiseAND(2**7 - 1)).alias("days_in_last_week"),
            F.min("days_before_end").alias("idle_days"),
            greatest(tenure, lit(0)).alias("tenure_days"),
            coalesce(tenure > 0, lit(True)).alias("is_registered"),
        )
        .withColumn("later_upgrades", F.max("upgrades").over(next_period_window))
    )
