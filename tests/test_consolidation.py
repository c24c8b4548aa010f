"""Test the results and scan volume of star schema consolidation and constraint checks, using synthetic data."""

from datetime import datetime

from pyspark.sql.functions import col

from playmart.operators.frames import literal_rows
from playmart.plans.queries import warehouse_consolidation
from playmart.quality.keys import constraint_report
from playmart.warehouse import TableSpec
from tests.support import assert_same_rows, count_rows_read, settings, write_tables

SHOPS = TableSpec("shops", {"shop": "bigint"}, primary_key=("shop",))
SALES = TableSpec(
    "sales",
    {"sale": "bigint", "shop": "bigint"},
    primary_key=("sale",),
    foreign_keys={"shop": "shops"},
)


def test_same_type_keys_are_checked_in_one_scan_per_table(spark, warehouse):
    warehouse[SHOPS].append(spark.range(900).toDF("shop"))
    warehouse[SALES].append(
        spark.range(1_000).toDF("sale").withColumn("shop", col("sale"))
    )
    actual = []
    rows_read = count_rows_read(
        spark,
        lambda: actual.extend(
            constraint_report(warehouse).filter("violating_rows > 0").collect()
        ),
    )
    assert_same_rows(actual, [("sales", "foreign_key", "shop", 100)])
    assert rows_read == 1_900


def test_null_duplicate_shared_and_composite_keys_are_each_reported_once(
    spark, warehouse
):
    assert constraint_report(warehouse).isEmpty()
    foreign_keys = {"shop": "shops", "item": "items"}
    stock_spec = TableSpec(
        "stock",
        {"shop": "int", "item": "string"},
        ("shop",),
        ("shop", "item"),
        foreign_keys,
    )
    empty_spec = TableSpec(
        "empty", {"item": "string"}, ("item",), ("item",), {"item": "stock"}
    )
    table_data = [
        (SHOPS, [(1,), (1,), (1,), (2,), (None,), (None,)]),
        (SALES, [(7, 1), (7, 7), (2, 7), (None, None), (1, None)]),
        (stock_spec, [(1, "a"), (1, "b"), (9, None), (9, None), (9, "a")]),
        (empty_spec, []),
    ]
    for spec, rows in table_data:
        warehouse[spec].append(literal_rows(spark, rows, spec.ddl))
    assert_same_rows(
        constraint_report(warehouse),
        [
            ("shops", "primary_key", "shop", 5),
            ("sales", "primary_key", "sale", 2),
            ("sales", "foreign_key", "shop", 2),
            ("stock", "not_null", "shop", 0),
            ("stock", "primary_key", "shop,item", 2),
            ("stock", "foreign_key", "shop", 3),
            ("stock", "foreign_key", "item", 3),
            ("empty", "not_null", "item", 0),
            ("empty", "primary_key", "item", 0),
            ("empty", "foreign_key", "item", 0),
        ],
    )


def test_consolidation_does_not_rescan_fact_table_per_key(spark, tmp_path):
    recordings = [("S1", "A1"), ("S1", None), (None, "A1"), (None, None)] * 500
    plays = [
        {
            "songplay_id": i,
            "start_time": datetime(2024, 8, 1),
            "user_id": i % 3,
            "song_id": song,
            "artist_id": artist,
        }
        for i, (song, artist) in enumerate(recordings)
    ]
    input_dir = write_tables(tmp_path, past_songplays=plays)
    actual = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_read = count_rows_read(
            spark,
            lambda: actual.extend(warehouse_consolidation(spark, input_dir).collect()),
        )
    assert_same_rows(
        [
            (row.songplay_id, row.song_id, row.artist_id, row.title, row.name)
            for row in actual
        ],
        [
            (i, song, artist, song and "Unknown", artist and "Unknown")
            for i, (song, artist) in enumerate(recordings)
        ],
    )
    assert rows_read < 14 * len(plays)
