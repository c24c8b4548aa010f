"""Test that scratch tables are deleted on scope exit and other files in the shared directory are preserved."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from playmart.cli import main
from playmart.schema import STAGING_EVENTS
from playmart.scratch import scratch_path, scratch_scope, scratch_table
from playmart.session import side_by_side
from playmart.streaming import inputs
from playmart.streaming.job import StreamJob
from tests.support import Stopped, assert_same_rows, plans_run, write_parquet


def is_on_disk(rows):
    return Path(urlparse(rows.inputFiles()[0]).path).exists()


def test_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch_table(spark.range(1))
    with scratch_scope(spark):
        outer_df = scratch_table(spark.range(2))
        with scratch_scope(spark):
            inner_df = scratch_table(outer_df)
            export_path = scratch_path(spark, "export")
            inner_df.write.parquet(export_path)
        second_outer_df = scratch_table(outer_df)
        assert not is_on_disk(inner_df) and is_on_disk(second_outer_df)
    assert not is_on_disk(outer_df) and not is_on_disk(second_outer_df)
    assert is_on_disk(unscoped_df) and spark.read.parquet(export_path).count() == 2


def test_scope_deletes_tables_from_concurrent_jobs_on_failure(spark):
    scratch_dfs = []
    with pytest.raises(Stopped), scratch_scope(spark):
        with side_by_side(
            spark, scratch_table, [spark.range(1), spark.range(2)]
        ) as results:
            scratch_dfs += filter(is_on_disk, results)
        raise Stopped
    assert len(scratch_dfs) == 2 and not any(map(is_on_disk, scratch_dfs))


def test_scratch_tables_are_deleted_between_micro_batches(spark, warehouse, tmp_path):
    for ts in range(3):
        write_parquet(
            tmp_path / "events" / f"{ts}.parquet", "staging_events", [{"ts": ts}]
        )
    scratch_dfs, on_disk_counts = [], []

    def copy_through_scratch(target, rows, batch):
        scratch_dfs.append(scratch_table(rows))
        on_disk_counts.append(sum(map(is_on_disk, scratch_dfs)))
        target[STAGING_EVENTS].append(scratch_dfs[-1], batch)

    stream = inputs.arriving_events(spark, str(tmp_path / "events"), files_per_batch=1)
    copied_df = StreamJob("copy", STAGING_EVENTS, copy_through_scratch).catch_up(
        stream, warehouse
    )
    assert_same_rows(copied_df.select("ts"), [(0,), (1,), (2,)])
    assert on_disk_counts == [1, 1, 1] and not any(map(is_on_disk, scratch_dfs))


def test_cli_command_writes_output_and_deletes_scratch_tables(
    spark, tiny_dir, tmp_path
):
    with plans_run(spark) as plans:
        assert (
            main(
                [
                    "query",
                    "related_artists",
                    "--data",
                    tiny_dir,
                    "--output",
                    str(tmp_path / "related"),
                ]
            )
            == 0
        )
    table_paths = {
        Path(path)
        for plan in plans
        for path in re.findall(r"file:(\S+/rows-[0-9a-f]{32})", plan)
    }
    assert table_paths and not any(table_path.exists() for table_path in table_paths)
    assert not spark.read.parquet(str(tmp_path / "related")).isEmpty()
