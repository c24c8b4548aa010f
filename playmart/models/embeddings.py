"""Song embeddings in which songs played close together have similar vectors."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    count,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from playmart.discovery.flow import build_song_edges
from playmart.functions.columns import pushdown_barrier
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows
from playmart.scratch import materialize, materialize_with_metrics, scratch_table

_LINKS_PER_BLOCK = 2_000_000
_MIN_BLOCKS = 4


def song_embeddings(
    songplays: DataFrame, dimensions: int = 32, iterations: int = 6
) -> DataFrame:
    """Return `plays` and an L2-normalized `vector` for each played song, so dot products are cosine similarities.

    The vectors factorize the co-occurrence matrix of consecutively played songs. Alternating least squares
    (ALS) keeps the factors distributed; MLlib's Word2Vec would collect all vectors in one process.
    """
    play_counts = (
        songplays.filter("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(count("*").alias("plays"))
    )
    songs = scratch_table(number_rows(play_counts, ["song_id"], "id"))
    # Add self-loops, which make direct neighbours more similar and give isolated songs a vector.
    edges = materialize(build_song_edges(songplays)).union(
        songs.select("song_id", "song_id", lit(1))
    )
    for join_key, als_col in (("song_id", "user"), ("other_id", "item")):
        edges = lookup_join(
            edges, songs.select("song_id", "id").toDF(join_key, als_col), [join_key]
        )
    weighted_edges = edges.select("user", "item", log1p("listeners").alias("rating"))
    ratings, metrics = materialize_with_metrics(
        materialize, weighted_edges, links=count("*")
    )
    if not metrics["links"]:
        return songs.select(
            "song_id", "plays", lit(None).cast("array<float>").alias("vector")
        )

    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20.0,
        regParam=0.5,
        seed=0,
    )
    factors = (
        als.setNumBlocks(max(metrics["links"] // _LINKS_PER_BLOCK, _MIN_BLOCKS))
        .fit(ratings)
        .userFactors
    )
    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x**2))
    vector = transform(
        "features", lambda x: zeroifnull(try_divide(x, "norm")).cast("float")
    )
    unit_vectors = factors.withColumn("norm", pushdown_barrier(norm)).select(
        "id", vector.alias("vector")
    )
    return materialize(songs.join(unit_vectors, "id").drop("id"))
