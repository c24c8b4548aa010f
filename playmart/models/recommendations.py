"""Song recommendations by matrix factorization of listening history.

Implicit ALS (Hu, Koren and Volinsky, ICDM 2008) represents users and songs as non-negative latent factor
vectors. A user's recommendations are the exact top-k unheard songs, ranked by the inner product of the
user and song factors.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from playmart.functions.epoch import date_of
from playmart.models.evaluation import Metrics, ModelRun
from playmart.operators.inner_products import top_inner_products
from playmart.operators.joins import lookup_join
from playmart.operators.partitioning import repartition_fully, task_count
from playmart.operators.ranking import number_rows, top_per_group
from playmart.scratch import materialize, scratch_table

ALS_RANK = 32
ALS_SETTINGS = {"maxIter": 8, "regParam": 0.1, "alpha": 2.0, "seed": 0}

_RANKS_PER_PAGE = 1_000
_RECOMMENDATION_KEY = ["user_id", "song_id"]


def recommend(songplays: DataFrame, cutoff: date, count: int = 10) -> ModelRun:
    """Recommend unheard songs to each user, training on all plays before the cutoff.

    The metrics count the recommendations that were played later, compared with a baseline of the most
    popular unheard songs.
    """
    plays = songplays.filter("song_id IS NOT NULL")
    is_history = date_of("start_time") < cutoff
    interactions = scratch_table(
        plays.filter(is_history).select(*_RECOMMENDATION_KEY).distinct()
    )
    user_song_counts = interactions.groupBy("user_id").agg(F.count("*").alias("songs"))
    users = scratch_table(number_rows(user_song_counts, ["user_id"], "user"))
    ranked_songs = scratch_table(
        number_rows(
            interactions.groupBy("song_id").count(), [desc("count"), "song_id"], "place"
        )
    )

    user_factors, song_factors = _factorize(interactions, users, ranked_songs)
    top_songs = _top_unheard_songs(user_factors, song_factors, interactions, count)
    recommendations = materialize(
        top_songs.select("user_id", "rank", "song_id", "score")
    )

    popular_unheard = lookup_join(
        _explode_chart_ranks(users, count), ranked_songs, ["place"]
    ).join(interactions, _RECOMMENDATION_KEY, "anti")
    baseline = top_per_group(popular_unheard, ["user_id"], ["place"], count)
    return ModelRun(
        recommendations,
        _evaluate_against_baseline(
            recommendations, baseline, plays.filter(~is_history)
        ),
    )


def _factorize(
    interactions: DataFrame, users: DataFrame, ranked_songs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on the numeric user and song indices, and return the user factors (`mix`) and song factors (`appeal`)."""
    indexed = lookup_join(
        lookup_join(interactions, users, ["user_id"]), ranked_songs, ["song_id"]
    )
    ratings = indexed.select("user", "place", lit(1.0).alias("rating"))
    if interactions.isEmpty():
        user_factors = song_factors = ratings.select(
            "user", array().cast("array<float>")
        )
    else:
        als = ALS(
            rank=ALS_RANK,
            itemCol="place",
            implicitPrefs=True,
            nonnegative=True,
            **ALS_SETTINGS,
        )
        model = als.setNumBlocks(task_count(interactions)).fit(ratings)
        user_factors = model.userFactors
        song_factors = model.itemFactors
    return (
        scratch_table(
            users.join(user_factors.toDF("user", "mix"), "user").select(
                "user_id", "mix"
            )
        ),
        scratch_table(
            ranked_songs.join(song_factors.toDF("place", "appeal"), "place").select(
                "song_id", "appeal"
            )
        ),
    )


def _top_unheard_songs(
    user_factors: DataFrame,
    song_factors: DataFrame,
    interactions: DataFrame,
    count: int,
) -> DataFrame:
    """Return each user's top `count` unheard songs by `score`, breaking ties by the smaller id."""
    users = user_factors.selectExpr("user_id AS seeker", "mix AS vector")
    songs = song_factors.selectExpr("song_id AS item", "appeal AS vector")
    top_songs = top_inner_products(
        users, songs, interactions.toDF("seeker", "item"), ALS_RANK, count
    )
    return top_songs.withColumnsRenamed({"seeker": "user_id", "item": "song_id"})


def _explode_chart_ranks(users: DataFrame, unheard_count: int) -> DataFrame:
    """Explode each user into one row for each of the top `songs` + `unheard_count` chart ranks.

    Ranks are split into pages and repartitioned, so that no single task generates all rows of a very active user.
    """
    last_rank = col("songs") + (unheard_count - 1)
    page_start = col("page")
    pages = users.withColumn(
        "page", explode(sequence(lit(0), last_rank, lit(_RANKS_PER_PAGE)))
    )
    rank = explode(
        sequence(page_start, least(page_start + (_RANKS_PER_PAGE - 1), last_rank))
    )
    return (
        repartition_fully(pages, "user_id", "page")
        .withColumn("place", rank)
        .drop("songs", "page")
    )


def _evaluate_against_baseline(
    recommendations: DataFrame, baseline: DataFrame, holdout_plays: DataFrame
) -> Metrics:
    is_from_model = col("ours")
    is_played = isnotnull("played")
    song_id = col("song_id")
    return (
        recommendations.select(*_RECOMMENDATION_KEY, lit(True).alias("ours"))
        .union(baseline.select(*_RECOMMENDATION_KEY, lit(False)))
        .join(
            holdout_plays.select(
                *_RECOMMENDATION_KEY, lit(True).alias("played")
            ).distinct(),
            _RECOMMENDATION_KEY,
            "left",
        )
        .agg(
            count_if(is_from_model & is_played).alias("hits"),
            count_if(~is_from_model & is_played).alias("baseline_hits"),
            count_distinct(when(is_from_model, song_id)).alias("distinct_songs"),
            count_distinct(when(~is_from_model, song_id)).alias(
                "baseline_distinct_songs"
            ),
        )
        .first()
        .asDict()
    )
