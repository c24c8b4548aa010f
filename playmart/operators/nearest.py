"""Exact geospatial k-nearest-neighbour search that scales almost linearly, even in dense areas.

Each point gets an upper bound on the distance to its k-th neighbour from the adjacent points on a
Z-order curve. It then probes a grid whose cells are about as wide as that bound: metres in a city
centre, kilometres in rural areas.

Distances are rounded to whole metres, so in dense areas many points tie at 0 and are ranked by id. A dense
cell is a `spot` (a cube in which all distances round to 0) with enough points to fill a neighbour list.
It is searched once for all of its points, and only for ids no greater than those already in that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from playmart.functions.columns import pushdown_barrier
from playmart.functions.geo import to_cartesian, distance_m, z_order
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize, scratch_table

_AXES = ("x", "y", "z")
# Edge length of a `spot` cell. Its diagonal is just under half a metre.
_MIN_CELL_SIZE_M = 0.28
# Ratio between the cell widths of consecutive grid levels.
_GRID_FACTOR = 4


def nearest_neighbours(points: DataFrame, count: int, max_distance_m: int) -> DataFrame:
    """Find each point's `count` nearest neighbours within `max_distance_m`.

    `points` has a unique `id` and a `position`, and is read twice. The result has `id`, `rank`,
    `neighbor_id` and `distance_m` in whole metres. Ties are broken by id.
    """
    # Every search also finds the point itself.
    count_with_self = count + 1
    cell = struct(*(floor(col(axis) / _MIN_CELL_SIZE_M).alias(axis) for axis in _AXES))
    indexed_points = points.withColumns(to_cartesian("position")).withColumn(
        "spot", cell
    )
    # Among points at the same position, only those with the smallest ids can be selected as neighbours.
    with_z_order = top_per_group(
        indexed_points, ["position"], ["id"], count_with_self
    ).withColumn("curve", z_order("position"))
    candidates = materialize(
        with_z_order.repartitionByRange("curve", "id").withColumn(
            "stretch", spark_partition_id()
        )
    )

    dense_cells = materialize(
        top_per_group(candidates, ["spot"], ["id"], count_with_self).filter(
            col("rank") == count_with_self
        )
    )
    sparse_points = lookup_join(
        _with_search_radius(candidates, count_with_self, max_distance_m),
        dense_cells.select("spot"),
        ["spot"],
        "anti",
    )
    dense_candidates = _join_by_grid_cell(
        dense_cells.withColumn("radius", lit(1.0)), candidates, 1
    ).filter("neighbor_id <= id")

    pairs = _join_by_grid_cell(
        sparse_points, candidates, max_distance_m + 2
    ).unionByName(
        lookup_join(
            indexed_points.select("id", "position", "spot"),
            dense_candidates.drop("id", "position"),
            ["spot"],
        )
    )
    pairs_in_range = (
        pairs.filter("id != neighbor_id")
        .withColumn(
            "distance_m", floor(distance_m("position", "neighbor_position") + 0.5)
        )
        .filter(col("distance_m") <= max_distance_m)
    )
    nearest = top_per_group(
        pairs_in_range, ["id"], ["distance_m", "neighbor_id"], count
    )
    return nearest.select("id", "rank", "neighbor_id", "distance_m")


def _with_search_radius(
    candidates: DataFrame, min_points: int, max_distance_m: int
) -> DataFrame:
    """Add a `radius` covering `min_points` points, capped at `max_distance_m`, plus a metre for rounding ties."""
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "id")
        .rowsBetween(-min_points, min_points)
    )
    distances = sort_array(
        transform("beside", lambda other: distance_m("position", other))
    )
    radius = least(get(distances, min_points - 1), lit(max_distance_m)) + 1.01
    with_adjacent = candidates.withColumn(
        "beside", collect_list("position").over(window)
    )
    return with_adjacent.withColumn("radius", pushdown_barrier(radius)).drop("beside")


def _join_by_grid_cell(
    queries: DataFrame, candidates: DataFrame, max_radius: int
) -> DataFrame:
    """Join each query point to the candidates in the grid cells that its `radius` overlaps."""
    widths = [1]
    while widths[-1] < max_radius:
        widths.append(widths[-1] * _GRID_FACTOR)
    all_widths = lit(widths)
    width = col("width")
    radius = col("radius")

    index = candidates.withColumn("width", explode(all_widths)).select(
        col("id").alias("neighbor_id"),
        col("position").alias("neighbor_position"),
        width,
        *(floor(col(axis) / width).alias(axis) for axis in _AXES),
    )
    probe_width = array_min(
        F.filter(all_widths, lambda cell_width: cell_width >= radius)
    )
    probes = queries.select(
        "id",
        "position",
        "spot",
        radius,
        *_AXES,
        pushdown_barrier(probe_width).alias("width"),
    )
    for axis in _AXES:
        cells = sequence(
            floor((col(axis) - radius) / width), floor((col(axis) + radius) / width)
        )
        probes = probes.withColumn(axis, explode(cells))
    matches = lookup_join(index, scratch_table(probes), ["width", *_AXES])
    return matches.select("id", "position", "spot", "neighbor_id", "neighbor_position")
