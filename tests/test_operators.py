"""Test joins, ranking and running aggregates against reference implementations and under data skew."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from playmart.functions.epoch import (
    CALENDAR_END_MS,
    CALENDAR_START_MS,
    to_second_timestamp,
)
from playmart.operators.frames import literal_rows
from playmart.operators.joins import lookup_join, salted_join
from playmart.operators.merge import upsert
from playmart.operators.partitioning import sort_by_time
from playmart.operators.ranking import number_rows, top_per_group
from playmart.operators.running import preceding, following, with_running_aggregates
from tests.support import assert_same_rows, settings, sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def copies(spark):
    """Return a DataFrame of identical rows."""
    return spark.range(6_400, numPartitions=64).select(least("id", lit(0)).alias("id"))


def get_largest_partition_share(df):
    partition_sizes = Counter(
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 60 + [None] * 20 + [2, 3, 3] + [4] * 15
    skewed_df = literal_rows(
        spark,
        [(key, index % 40) for index, key in enumerate(keys)],
        "key int, value int",
    )
    lookup_df = literal_rows(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (5, "e")],
        "key int, label string",
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how, slice_rows=7),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_exact_duplicates_across_partitions(spark, copies):
    assert (
        get_largest_partition_share(
            salted_join(copies, spark.range(3), ["id"], slice_rows=100)
        )
        < 0.5
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        salted_join(spark.range(1), literal_rows(spark, [(0,)], "id int"), ["id"])


def test_lookup_join_broadcasts_only_within_size_threshold(spark, copies):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "_salt" not in get_physical_plan(
            lookup_join(copies, spark.range(10), ["id"])
        )
        assert "_salt" in get_physical_plan(
            lookup_join(copies, spark.range(1_000), ["id"])
        )


def test_chained_lookup_joins_do_not_duplicate_input_plan(spark, copies):
    df = copies
    for _ in range(4):
        df = lookup_join(df, spark.range(3), ["id"], "left")
    assert get_physical_plan(df).count("Range (0, 6400") == 1


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df).partition("Exchange")[2]
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_row_numbers_and_cumulative_sums_continue_across_partitions(spark):
    values = [5] * 300 + random.Random(2).choices(range(20), k=200)
    df = literal_rows(
        spark, [(value,) for value in values], "value bigint"
    ).repartition(16)
    sorted_values = sorted(values, reverse=True)
    expected = zip(
        sorted_values,
        range(10, 510),
        accumulate(sorted_values),
        [sum(values)] * 500,
        strict=True,
    )
    assert_same_rows(
        number_rows(df, [desc("value")], "number", start=10, cumulate="value"), expected
    )
    assert get_largest_partition_share(number_rows(df, ["value"], "number")) < 0.4


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "number", cumulate="id").isEmpty()


@pytest.mark.parametrize("then_by", [[], ["tag"]], ids=["time_alone", "time_and_tag"])
@pytest.mark.parametrize(
    "crowd",
    [[], [7_000] * 2_000, [None] * 2_000],
    ids=["even", "hot_second", "many_nulls"],
)
def test_sort_by_time_sorts_globally_and_balances_skewed_timestamps(
    spark, crowd, then_by
):
    rng = random.Random(4)
    timestamps_ms = [
        None,
        CALENDAR_START_MS,
        CALENDAR_END_MS - 1,
        *rng.choices(range(-20_000, 20_000), k=800),
        *crowd,
    ]
    df = literal_rows(
        spark,
        [(ms, rng.choice([None, *range(50)])) for ms in timestamps_ms],
        "ms bigint, tag int",
    )
    timestamped_df = df.repartition(16).select(
        to_second_timestamp("ms").alias("time"), "tag"
    )
    sorted_df = sort_by_time(timestamped_df, "time", timestamped_df, then_by)

    actual = sorted_df.toArrow().select(["time", *then_by])
    assert [tuple(row.values()) for row in actual.to_pylist()] == sorted_rows(
        timestamped_df.select("time", *then_by)
    )
    assert get_largest_partition_share(sorted_df) < 0.4


@pytest.mark.parametrize("block_width", [1, 7, 1_000])
def test_running_aggregates_are_independent_of_block_width(spark, block_width):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.randrange(-40, 40),
            rng.choice([None, 1, 5]),
        )
        for _ in range(150)
    ]

    def get_window_values(key, in_window):
        return [
            value
            for row_key, row_position, value in rows
            if row_key == key and in_window(row_position) and value is not None
        ]

    expected = []
    for key, position, value in rows:
        before = get_window_values(key, position.__gt__)
        after = get_window_values(key, position.__lt__)
        expected.append(
            (
                key,
                position,
                value,
                sum(before) if before else None,
                min(after, default=None),
            )
        )
    df = literal_rows(spark, rows, "key string, position bigint, value int")
    aggregates = {
        "total": preceding(F.sum, "value"),
        "least": following(F.min, "value"),
    }
    assert_same_rows(
        with_running_aggregates(df, ["key"], "position", block_width, **aggregates),
        expected,
    )


def test_running_aggregates_distribute_hot_key_across_partitions(spark):
    hot_key_df = spark.range(10_000).withColumn("key", lit("hot"))
    assert (
        get_largest_partition_share(
            with_running_aggregates(
                hot_key_df, ["key"], "id", 100, previous=preceding(F.max, "id")
            )
        )
        < 0.4
    )


def test_upsert_replaces_whole_rows_using_null_safe_comparison(spark):
    ddl = "key int, a string, b string"
    target_df = literal_rows(
        spark, [(1, "x", None), (2, "x", "y"), (3, None, None), (4, None, None)], ddl
    )
    source_df = literal_rows(
        spark, [(1, "x", None), (2, "x", None), (4, "", None), (5, None, None)], ddl
    )
    assert_same_rows(
        upsert(target_df, source_df, ["key"], ["a", "b"]),
        [
            (1, "x", None, "unchanged"),
            (2, "x", None, "updated"),
            (3, None, None, "unchanged"),
            (4, "", None, "updated"),
            (5, None, None, "inserted"),
        ],
    )
