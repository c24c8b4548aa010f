"""Tests that writes to warehouse tables are atomic."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from playmart.plans import maintenance
from playmart.schema import SONGPLAYS, SONGS
from playmart.scratch import CHECKPOINT_SETTING, scratch_table
from playmart.warehouse import (
    ConcurrentChange,
    MissingRequiredValue,
    TableSpec,
    Warehouse,
    commit_in_order,
)
from tests.support import (
    Stopped,
    assert_files_range_sorted,
    assert_same_rows,
    make_table_df,
    count_rows_scanned,
    settings,
    make_failing_audit,
    write_files,
)

NUMBERS = TableSpec("numbers", {"id": "bigint"}, required=("id",))
NUMBERS_BY_PARITY = replace(NUMBERS, partition_by="id % 2")


def read_sorted_ids(table, **options):
    return sorted(row.id for row in table.read(**options).collect())


def list_parquet_files(warehouse):
    return list(Path(warehouse.location).rglob("*.parquet"))


def test_create_and_drop_are_idempotent(spark, warehouse):
    table = warehouse[NUMBERS]
    table.drop()
    assert not table.exists() and read_sorted_ids(table) == []
    table.append(spark.range(2))
    table.create()
    assert read_sorted_ids(table) == [0, 1]
    table.drop()
    assert not table.exists() and read_sorted_ids(table) == []


def test_table_specs_are_persisted_with_tables(spark, warehouse):
    warehouse[SONGPLAYS].create()
    warehouse[NUMBERS].append(spark.range(3))
    reopened = Warehouse(spark, warehouse.location)
    assert [table.spec for table in reopened.tables().values()] == [NUMBERS, SONGPLAYS]
    assert reopened.sql("SELECT sum(id) FROM numbers").first()[0] == 3


def test_registered_view_reflects_later_commits_from_other_sessions(spark, warehouse):
    warehouse[NUMBERS].create()
    warehouse.register_views()
    other_session = spark.newSession()
    other_session_table = Warehouse(other_session, warehouse.location)[NUMBERS]
    other_session_table.append(other_session.range(3))
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 3
    other_session_table.drop()
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 0


@pytest.mark.parametrize(
    "mistake", [{"required": ("typo",)}, {"sort_by": "id", "partition_by": "id"}]
)
def test_invalid_table_specs_are_rejected(mistake):
    with pytest.raises(ValueError):
        replace(NUMBERS, **mistake)


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    songs_table = warehouse[SONGS]
    with pytest.raises(MissingRequiredValue, match="title is null in 1"):
        songs_table.append(
            make_table_df(
                spark, SONGS, [{"title": "", "duration": 1.0}, {"duration": 2.0}]
            )
        )
    assert songs_table.read().isEmpty() and not list_parquet_files(warehouse)


def test_append_with_missing_column_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="lack year"):
        warehouse[SONGS].append(make_table_df(spark, SONGS, []).drop("year"))


def test_failed_job_leaves_table_unchanged(spark, warehouse):
    table = warehouse[NUMBERS]
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.current().replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull())
        )
    assert read_sorted_ids(table) == [0, 1]


def test_readers_have_snapshot_isolation(spark, warehouse):
    table = warehouse[NUMBERS]
    table.append(spark.range(3))
    before_df = table.read()
    table.current().replace(before_df.filter("id > 1"))
    assert before_df.count() == 3 and read_sorted_ids(table) == [2]


def test_overwrite_is_rejected_after_concurrent_write(spark, warehouse):
    table = warehouse[NUMBERS]
    table.append(spark.range(1))
    pending_overwrite = table.current().replacing(table.read())
    Warehouse(spark, warehouse.location)[NUMBERS].append(spark.range(1, 2))
    with pytest.raises(ConcurrentChange):
        commit_in_order(pending_overwrite)
    assert read_sorted_ids(table) == [0, 1]


def test_writes_after_failed_write_are_not_committed(spark, warehouse):
    failing_warehouse = Warehouse(
        spark, warehouse.location, audit=make_failing_audit("second")
    )
    tables = [
        failing_warehouse[replace(NUMBERS, name=name)]
        for name in ("first", "second", "third")
    ]
    with pytest.raises(Stopped):
        commit_in_order(*(table.appending(spark.range(1)) for table in tables))
    assert [read_sorted_ids(table) for table in tables] == [[0], [], []]
    assert all("/first/" in str(path) for path in list_parquet_files(warehouse))


def test_partitions_are_read_and_overwritten_independently(spark, warehouse):
    table = warehouse[NUMBERS_BY_PARITY]
    table.append(spark.range(4))
    even_files = table.read(["0"]).inputFiles()
    table.current().replace(spark.range(7, 8), partitions=["1"])
    assert read_sorted_ids(table) == [0, 2, 7] and read_sorted_ids(
        table, partitions=["1"]
    ) == [7]
    assert table.read(["0"]).inputFiles() == even_files


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse[NUMBERS_BY_PARITY]
    table.append(spark.range(4))
    table.append(spark.range(7, 8))
    even_files = table.read(["0"]).inputFiles()
    maintenance.compact(table)
    assert read_sorted_ids(table) == [0, 1, 2, 3, 7]
    assert (
        table.read(["0"]).inputFiles() == even_files
        and len(table.read(["1"]).inputFiles()) == 1
    )


def test_purge_deletes_only_files_written_by_same_run(spark, warehouse):
    warehouse[NUMBERS].append(spark.range(1))
    previous_run_files = list_parquet_files(warehouse)
    table = Warehouse(spark, warehouse.location)[NUMBERS]
    table.current().replace(spark.range(1, 2))
    table.current().replace(spark.range(2, 3))
    assert table.purge() == [str(previous_run_files[0].parent)]
    assert sorted(pq.read_table(list_parquet_files(warehouse))["id"].to_pylist()) == [
        0,
        2,
    ]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    table = warehouse[
        TableSpec("keyed", {"key": "bigint", "id": "bigint"}, identity="key")
    ]
    table.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    assert table.commits.latest().added_rows == 100
    table.append(spark.range(100, 200))
    assert (
        read_sorted_ids(table) == list(range(200))
        and table.read().select("key").distinct().count() == 200
    )


def test_compaction_restores_global_sort_order_and_enables_data_skipping(
    spark, warehouse
):
    timestamps = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(2_400)]
    fact_table = warehouse[SONGPLAYS]
    for batch in (timestamps[::2], timestamps[1::2]):
        fact_table.append(
            make_table_df(
                spark, SONGPLAYS, [{"start_time": ts, "user_id": 1} for ts in batch]
            ).drop("songplay_id")
        )
    before_df = fact_table.read()
    maintenance.compact(fact_table)

    assert_same_rows(fact_table.read(), before_df)
    assert_files_range_sorted(fact_table)
    two_days_df = fact_table.read_range("2024-02-01 12:00:00", "2024-02-03 12:00:00")
    assert (
        two_days_df.count() == 48
        and count_rows_scanned(two_days_df) < len(timestamps) / 3
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        day_predicate = "start_time >= '2024-02-01' AND start_time < '2024-02-02'"
        one_day_df = warehouse.sql(f"SELECT * FROM songplays WHERE {day_predicate}")
        assert (
            one_day_df.count() == 24
            and count_rows_scanned(one_day_df) < len(timestamps) / 3
        )


def test_skewed_sort_key_is_split_across_files(spark, warehouse):
    years = [0] * 1_500 + [None] * 50 + list(range(1600, 2020))
    songs_df = make_table_df(
        spark, SONGS, [{"title": "", "duration": 1.0, "year": year} for year in years]
    ).repartition(16)
    songs_table = warehouse[SONGS]
    with settings(spark, {"spark.sql.files.minPartitionNum": "16"}):
        maintenance.write_sorted(songs_table.current(), scratch_table(songs_df))
    assert_files_range_sorted(songs_table)
    assert (
        songs_table.read()
        .filter("year = 0")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 3
    )
    assert count_rows_scanned(songs_table.read_range(1990, 2000)) < len(years) / 3


def test_sql_year_filter_skips_data_within_single_file(spark, warehouse):
    rows = [{"title": "", "duration": 1.0, "year": 1950 + i % 70} for i in range(7_000)]
    warehouse[SONGS].append(make_table_df(spark, SONGS, rows))
    nineties_df = warehouse.sql("SELECT * FROM songs WHERE year BETWEEN 1990 AND 1999")
    assert (
        nineties_df.count() == 1_000 and count_rows_scanned(nineties_df) < len(rows) / 3
    )


def test_commit_file_without_inheritance_field_is_read_as_full_snapshot(warehouse):
    write_files(
        Path(warehouse.location),
        {"numbers/commits/0000000001.json": '{"version": 1, "folders": ["data/a"]}'},
    )
    assert warehouse[NUMBERS].commits.latest().folders == ["data/a"]


def test_scratch_data_uses_session_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    with settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert Warehouse.scratch(session).location.startswith(str(tmp_path))
    assert all(
        str(tmp_path) in path for path in scratch_table(session.range(1)).inputFiles()
    )
