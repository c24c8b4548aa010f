"""Artist entity resolution and geographic nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, zeroifnull

from playmart.functions.columns import weighted_mode, truncated_div
from playmart.functions.geo import position_or_null
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.nearest import nearest_neighbours
from playmart.schema import ARTISTS
from playmart.scratch import materialize
from playmart.warehouse import TableSpec

GOLDEN_ARTISTS = TableSpec(
    "golden_artists",
    {**ARTISTS.columns, "records": "bigint"},
    primary_key=("artist_id",),
)


def build_golden_records(catalog: DataFrame) -> DataFrame:
    """Build one golden record per artist, choosing the most frequent name, location and position independently."""
    attributes = {
        "name": col("artist_name"),
        "location": nullif("artist_location", lit("")),
        "position": position_or_null("artist_latitude", "artist_longitude"),
    }
    # Each record is counted once per grouping set, so divide by the number of sets.
    record_count = truncated_div(F.sum("votes"), len(attributes))
    return (
        catalog.filter("artist_id IS NOT NULL")
        .withColumns(attributes)
        .groupingSets(
            [["artist_id", name] for name in attributes], "artist_id", *attributes
        )
        .agg(count("*").alias("votes"))
        .groupBy("artist_id")
        .agg(
            *(weighted_mode(name, "votes").alias(name) for name in attributes),
            record_count.alias("records"),
        )
        .select("artist_id", "name", "location", "position.*", "records")
    )


def cluster_artist_ids(aliases: DataFrame) -> DataFrame:
    """Cluster the ids in `aliases` (`artist_id`, `name`) into connected components linked by shared names."""
    aliases = materialize(aliases.filter("artist_id IS NOT NULL").distinct())
    valid_aliases = aliases.filter("name != ''")
    # Linking each id to the smallest id with the same name gives the same components as linking all pairs.
    name_groups = valid_aliases.groupBy("name").agg(
        F.min("artist_id").alias("other"), count("*").alias("ids")
    )
    edges = lookup_join(
        valid_aliases, name_groups.filter("ids > 1"), ["name"]
    ).withColumnRenamed("artist_id", "node")
    non_root_nodes = connected_components(edges).toDF("artist_id", "cluster_id")
    members = (
        aliases.select("artist_id")
        .distinct()
        .join(non_root_nodes, "artist_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "artist_id"))
    )
    with_counts = lookup_join(
        members, non_root_nodes.groupBy("cluster_id").count(), ["cluster_id"], "left"
    )
    return with_counts.select(
        "artist_id", "cluster_id", (zeroifnull("count") + 1).alias("cluster_size")
    )


def find_nearby_artists(
    catalog: DataFrame, k: int = 5, max_distance_m: int = 50_000
) -> DataFrame:
    """Find each artist's `k` nearest neighbours. If an artist has several valid positions, the smallest is used."""
    positions = (
        catalog.select(
            "artist_id", position_or_null("artist_latitude", "artist_longitude")
        )
        .toDF("id", "position")
        .dropna()
        .groupBy("id")
        .agg(F.min("position").alias("position"))
    )
    return nearest_neighbours(
        materialize(positions), k, max_distance_m
    ).withColumnRenamed("id", "artist_id")
