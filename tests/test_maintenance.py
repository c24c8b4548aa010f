"""Test idempotency and failure recovery of table maintenance jobs, using synthetic user data."""

from datetime import datetime
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import lit

from playmart.operators.frames import literal_rows
from playmart.plans import erasure, log_files, maintenance, rematch, upserts
from playmart.quality.keys import constraint_report
from playmart.schema import (
    ARTISTS,
    LOAD_ERRORS,
    REJECTED_ROWS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.sources.dataset import SCHEMAS, read_table, create_working_copy
from playmart.sources.raw import JsonArchive
from playmart.warehouse import ConcurrentChange, Snapshot, Warehouse
from tests.support import (
    Stopped,
    assert_files_range_sorted,
    assert_same_rows,
    make_table_df,
    make_failing_audit,
)

NOON = datetime(2024, 8, 1, 12)


def fact_rows(spark, user_ids):
    return make_table_df(
        spark,
        SONGPLAYS,
        [{"start_time": NOON, "user_id": user_id} for user_id in user_ids],
    ).drop("songplay_id")


@pytest.mark.parametrize(
    ("merge", "spec", "source"),
    [
        (upserts.merge_users, USERS, "staging_events"),
        (upserts.merge_songs, SONGS, "staging_songs"),
    ],
)
def test_merge_is_idempotent(spark, odd_dir, merge, spec, source):
    warehouse = create_working_copy(spark, odd_dir, **{f"past_{spec.name}": spec})
    first_run_df, second_run_df = (
        merge(warehouse, read_table(spark, odd_dir, source)) for _ in range(2)
    )
    assert {row.action for row in second_run_df.collect()} == {"unchanged"}
    assert_same_rows(warehouse[spec].read(), first_run_df.drop("action"))


def test_dense_ids_start_at_zero_and_continue_across_appends(spark, warehouse):
    maintenance.append_with_dense_ids(warehouse, fact_rows(spark, [9, 7, 7]))
    maintenance.append_with_dense_ids(warehouse, fact_rows(spark, [8]))
    assert_same_rows(
        warehouse[SONGPLAYS].read().select("songplay_id", "user_id"),
        [(0, 7), (1, 7), (2, 9), (3, 8)],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fact_table_stays_sorted_by_time_after_id_assignment_and_deduplication(
    spark, odd_dir, warehouse
):
    maintenance.append_with_dense_ids(
        warehouse, read_table(spark, odd_dir, "past_songplays").drop("songplay_id")
    )
    assert_files_range_sorted(warehouse[SONGPLAYS])
    maintenance.remove_repeated_plays(warehouse)
    assert_files_range_sorted(warehouse[SONGPLAYS])


def test_deduplication_and_backfill_are_idempotent(spark, warehouse):
    fact_table = warehouse[SONGPLAYS]
    fact_table.append(fact_rows(spark, [1, 1, 2]))
    assert_same_rows(
        maintenance.remove_repeated_plays(warehouse).select("user_id", "copies"),
        [(1, 2), (2, 1)],
    )
    assert_same_rows(
        maintenance.remove_repeated_plays(warehouse).select("user_id", "copies"),
        [(1, 1), (2, 1)],
    )
    assert [
        maintenance.backfill_time(warehouse, fact_table.read()).count()
        for _ in range(2)
    ] == [1, 0]


def test_constraint_report_detects_duplicate_and_orphaned_keys(spark, warehouse):
    warehouse[USERS].append(
        make_table_df(spark, USERS, [{"user_id": 1}, {"user_id": 1}, {"user_id": 2}])
    )
    warehouse[SONGPLAYS].append(fact_rows(spark, [1, 3, 3, 4]))
    assert_same_rows(
        constraint_report(warehouse).filter("violating_rows > 0"),
        [
            ("users", "primary_key", "user_id", 2),
            ("songplays", "foreign_key", "user_id", 3),
            ("songplays", "foreign_key", "start_time", 4),
        ],
    )


def test_resumed_erasure_removes_users_whose_closure_events_were_deleted(
    spark, tmp_path
):
    pending_failures = [Stopped()]

    def fail_once_on_rewrite(table_name, df):
        if table_name == SONGPLAYS.name and df.count() == 1 and pending_failures:
            raise pending_failures.pop()

    warehouse = Warehouse(spark, str(tmp_path), audit=fail_once_on_rewrite)
    events = [
        {"user_id": 1, "page": "CloseAccount"},
        {"user_id": 2},
        {"page": "CloseAccount"},
    ]
    warehouse[STAGING_EVENTS].append(make_table_df(spark, STAGING_EVENTS, events))
    warehouse[SONGPLAYS].append(fact_rows(spark, [1, 1, 2]))
    with pytest.raises(Stopped):
        erasure.erase_closed_accounts(warehouse)

    result = erasure.erase_closed_accounts(warehouse)
    assert_same_rows(
        result.report, [("songplays", 3, 1, 1), ("staging_events", 2, 2, 0)]
    )
    files = [
        path
        for path in tmp_path.rglob("part-*")
        if erasure.CLOSED_ACCOUNTS.name not in path.parts
    ]
    arrow_tables = [
        ds.dataset(path, format=path.suffix[1:]).to_table() for path in files
    ]
    assert {
        user_id for table in arrow_tables for user_id in table["user_id"].to_pylist()
    } == {2, None}
    assert result.retired_folders == []


def test_erasure_reports_files_from_earlier_runs_without_deleting_them(
    spark, warehouse
):
    warehouse[STAGING_EVENTS].append(
        make_table_df(spark, STAGING_EVENTS, [{"user_id": 1, "page": "CloseAccount"}])
    )
    result = erasure.erase_closed_accounts(Warehouse(spark, warehouse.location))
    (retired_folder,) = result.retired_folders
    assert Path(retired_folder).exists() and warehouse[STAGING_EVENTS].read().isEmpty()
    with pytest.raises(erasure.IncompleteErasureError, match=Path(retired_folder).name):
        result.require_complete()


def test_erasure_covers_both_quarantine_tables_and_preserves_lineage_of_other_rows(
    spark, warehouse
):
    events_df = make_table_df(
        spark, STAGING_EVENTS, [{"user_id": 1, "page": "CloseAccount"}, {"user_id": 12}]
    )
    warehouse[STAGING_EVENTS].append(
        events_df.withColumn("file_path", lit("2025/02/a.json"))
    )
    rejected_rows = [
        '{"user_id":1,"location":"Town"}',
        '{"user_id":12}',
        '{"song_id":"S1"}',
    ]
    warehouse[REJECTED_ROWS].append(
        make_table_df(
            spark, REJECTED_ROWS, [{"row_json": row} for row in rejected_rows]
        )
    )
    malformed_records = ['{"userId": " 1", "loc', '{"userId":12', "oops"]
    warehouse[LOAD_ERRORS].append(
        make_table_df(
            spark, LOAD_ERRORS, [{"body": body} for body in malformed_records]
        )
    )
    erasure.erase_closed_accounts(warehouse).require_complete()
    assert_same_rows(
        warehouse[REJECTED_ROWS].read().select("row_json"), zip(rejected_rows[1:])
    )
    assert_same_rows(
        warehouse[LOAD_ERRORS].read().select("body"), zip(malformed_records[1:])
    )
    assert_same_rows(
        warehouse[STAGING_EVENTS].current().read().select("file_path"),
        [("2025/02/a.json",)],
    )


REWRITE_OPERATIONS = {
    "dedup": (SONGPLAYS, maintenance.remove_repeated_plays),
    "compact": (SONGPLAYS, lambda warehouse: maintenance.compact(warehouse[SONGPLAYS])),
    "users": (
        USERS,
        lambda warehouse: upserts.merge_users(
            warehouse, warehouse[STAGING_EVENTS].read()
        ),
    ),
    "songs": (
        SONGS,
        lambda warehouse: upserts.merge_songs(
            warehouse, warehouse[STAGING_SONGS].read()
        ),
    ),
    "erasure": (STAGING_EVENTS, erasure.erase_closed_accounts),
    "reload": (
        STAGING_EVENTS,
        lambda warehouse: log_files.reload_prefix(
            warehouse, make_empty_log_archive(warehouse.spark), "2025/02/"
        ),
    ),
}


def make_empty_log_archive(spark):
    return JsonArchive(literal_rows(spark, [], SCHEMAS["log_lines"]))


@pytest.mark.parametrize(
    ("spec", "rewrite"), REWRITE_OPERATIONS.values(), ids=REWRITE_OPERATIONS
)
def test_rewrite_raises_on_concurrent_append_without_losing_rows(
    spark, warehouse, monkeypatch, spec, rewrite
):
    values = {
        "start_time": NOON,
        "user_id": 1,
        "title": "Hit",
        "duration": 1.0,
        "page": "CloseAccount",
    }
    row_df = make_table_df(spark, spec, [values])
    original_read = Snapshot.read
    concurrent_writers = [Warehouse(spark, warehouse.location)]
    warehouse[spec].append(row_df)

    def read_with_concurrent_append(*args):
        df = original_read(*args)
        if concurrent_writers:
            concurrent_writers.pop()[spec].append(row_df)
        return df

    monkeypatch.setattr(Snapshot, "read", read_with_concurrent_append)
    with pytest.raises(ConcurrentChange):
        rewrite(warehouse)
    assert warehouse[spec].read().count() == 2


def test_deferred_plays_are_rematched_exactly_once_after_failure(spark, warehouse):
    def make_songs_df(*titles):
        return make_table_df(
            spark,
            SONGS,
            [{"song_id": f"S-{title}", "title": title} for title in titles],
        )

    artists_df = make_table_df(spark, ARTISTS, [{"artist_id": "A1", "name": "Star"}])
    plays = [
        {"page": "NextSong", "user_id": 1, "ts": 0, "artist": "Star", "song": song}
        for song in ("a", "b", "c")
    ]
    rematch.defer_unmatched_plays(
        warehouse,
        make_table_df(spark, STAGING_EVENTS, plays),
        make_songs_df("a"),
        artists_df,
    )
    with pytest.raises(Stopped):
        rematch.rematch_waiting_plays(
            Warehouse(spark, warehouse.location, make_failing_audit("waiting_plays")),
            make_songs_df("b"),
            artists_df,
        )

    recovered_per_run = [
        rematch.rematch_waiting_plays(
            warehouse, make_songs_df("a", "b", "c"), artists_df
        ).collect()
        for _ in range(3)
    ]
    assert [[row.song_id for row in rows] for rows in recovered_per_run] == [
        ["S-b"],
        ["S-c"],
        [],
    ]
    assert (
        warehouse[SONGPLAYS].read().count() == 2
        and warehouse[rematch.WAITING_PLAYS].read().isEmpty()
    )
