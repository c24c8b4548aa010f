"""Test warehouse loads from files and failure recovery, using synthetic log and song data."""

import json
from datetime import date

import pytest

from playmart.definitions import statement
from playmart.functions.epoch import midnight_ms
from playmart.plans import (
    etl,
    incremental,
    log_files,
    queries,
    replay,
    restatement,
    runs,
)
from playmart.plans.steps import LoadAbortedError
from playmart.schema import (
    CORE_TABLES,
    LOAD_ERRORS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
)
from playmart.sources.raw import JsonFolder
from playmart.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_fact_rows_match,
    assert_same_rows,
    restore_raw_files,
    run_sql,
    sorted_rows,
    make_failing_audit,
    write_files,
)

FEBRUARY = date(2025, 2, 27)
MARCH = date(2025, 3, 2)
SONG = {
    "song_id": "S1",
    "title": "Hit",
    "duration": 200.0,
    "artist_id": "A1",
    "artist_name": "Star",
}


def make_play_json(day, user_id=1, **overrides):
    ts = day and midnight_ms(day)
    return json.dumps(
        {
            "page": "NextSong",
            "song": "Hit",
            "artist": "Star",
            "userId": str(user_id),
            "ts": ts,
        }
        | overrides
    )


def make_delivery(spark, base_dir, log_lines, songs=(SONG,)):
    logs_dir = write_files(base_dir / "logs", {"2025/02/a.json": "\n".join(log_lines)})
    song_files = {f"A/B/{i}.json": json.dumps(song) for i, song in enumerate(songs)}
    return etl.RawInputs.from_folders(
        spark, logs_dir, write_files(base_dir / "songs", song_files)
    )


def count_table_rows(warehouse, specs=CORE_TABLES):
    return [warehouse[spec].read().count() for spec in specs]


def make_failing_warehouse(warehouse, table_name):
    return Warehouse(
        warehouse.spark, warehouse.location, make_failing_audit(table_name)
    )


def assert_equals_rebuild(warehouse, inputs):
    rebuilt = etl.build(Warehouse.scratch(warehouse.spark), inputs)
    for spec in (*CORE_TABLES[:-1], LOAD_ERRORS, REJECTED_ROWS):
        assert_same_rows(warehouse[spec].read(), rebuilt[spec].read())
    assert_fact_rows_match(
        warehouse[SONGPLAYS].read(), rebuilt[SONGPLAYS].read().drop("songplay_id")
    )


def test_build_from_folders_matches_archive_results(spark, data_dir, tmp_path):
    warehouse = etl.build_from_folders(
        spark, *restore_raw_files(data_dir, tmp_path), str(tmp_path / "warehouse")
    )
    assert_fact_rows_match(
        warehouse[SONGPLAYS].read(), run_sql(data_dir, statement("fact_rows_from_json"))
    )
    expected_errors = run_sql(data_dir, statement("load_error_report"))
    assert_same_rows(
        warehouse[LOAD_ERRORS].read().drop("file_path"),
        expected_errors.drop_columns("file_path"),
    )


def test_step_log_lists_steps_in_completion_order(spark, odd_dir):
    log = queries.etl_step_log(spark, odd_dir).orderBy("finished_at").collect()
    expected = sorted_rows(run_sql(odd_dir, statement("table_sizes_from_json")))
    assert [
        (step.step_no, step.table_name, step.rows_after) for step in log
    ] == expected
    assert all(step.seconds > 0.01 for step in log)


def test_rerun_duplicates_sources_and_appends_eight_times_the_fact_rows(spark, odd_dir):
    expected = []
    for step_no, table_name, row_count in sorted_rows(
        run_sql(odd_dir, statement("table_sizes_from_json"))
    ):
        rows_added = 8 * row_count if table_name == SONGPLAYS.name else row_count
        expected += [
            (1, step_no, table_name, row_count, row_count),
            (2, step_no, table_name, rows_added, row_count + rows_added),
        ]
    assert_same_rows(
        queries.etl_rerun_append(spark, odd_dir).drop("finished_at"), expected
    )


def test_rebuild_starts_from_empty_tables(spark, warehouse, tmp_path):
    inputs = make_delivery(spark, tmp_path, [make_play_json(FEBRUARY), "oops"])
    etl.build(etl.build(warehouse, inputs), inputs)
    assert count_table_rows(warehouse, [*CORE_TABLES, LOAD_ERRORS]) == [1] * 8


@pytest.mark.parametrize(
    "stopped_step", [1, 4, 6], ids=lambda step: CORE_TABLES[step].name
)
def test_failed_build_resumes_without_repeating_completed_steps(
    spark, warehouse, tmp_path, stopped_step
):
    incomplete_song = {"song_id": "S2", "duration": 1.0, "artist_id": "A2"}
    inputs = make_delivery(
        spark,
        tmp_path,
        [make_play_json(FEBRUARY), make_play_json(None), "oops"],
        [SONG, incomplete_song, {"year": "x"}],
    )
    expected_counts = [2, 2, 1, 1, 1, 1, 1]
    with pytest.raises(Stopped):
        etl.build(
            make_failing_warehouse(warehouse, CORE_TABLES[stopped_step].name), inputs
        )
    assert count_table_rows(warehouse) == expected_counts[:stopped_step] + [0] * (
        7 - stopped_step
    )

    assert etl.resume(warehouse, inputs) == [
        spec.name for spec in CORE_TABLES[stopped_step:]
    ]
    assert etl.resume(warehouse, inputs) == []
    assert count_table_rows(warehouse) == expected_counts
    assert_same_rows(
        warehouse[LOAD_ERRORS].read().select("source", "line_no"),
        [("log", 3), ("song", 1)],
    )
    assert_same_rows(
        warehouse[REJECTED_ROWS].read().select("table_name", "column_name"),
        [("songs", "title"), ("artists", "name"), ("songplays", "start_time")],
    )


def test_strict_build_aborts_on_first_bad_record(spark, warehouse, tmp_path):
    inputs = make_delivery(
        spark, tmp_path, [make_play_json(FEBRUARY), '{"ts": "soon"}', "oops"]
    )
    with pytest.raises(
        LoadAbortedError, match="line_no=2, reason='bad_number', column_name='ts'"
    ):
        etl.build(warehouse, inputs, strict=True)
    assert count_table_rows(warehouse) == [0] * 7


def test_strict_build_aborts_on_not_null_violation_and_preserves_completed_steps(
    spark, warehouse, tmp_path
):
    inputs = make_delivery(
        spark, tmp_path, [make_play_json(FEBRUARY)], [SONG, {**SONG, "duration": None}]
    )
    with pytest.raises(LoadAbortedError, match="column_name='duration'"):
        etl.build(warehouse, inputs, strict=True)
    assert count_table_rows(warehouse) == [1, 2, 1, 0, 0, 0, 0]


def test_new_files_are_loaded_exactly_once_after_failure(spark, warehouse, tmp_path):
    inputs = make_delivery(spark, tmp_path, [make_play_json(FEBRUARY), "oops"])
    with pytest.raises(Stopped):
        incremental.refresh(make_failing_warehouse(warehouse, "songplays"), inputs)
    write_files(
        tmp_path / "logs",
        {"2025/03/b.json": f"{make_play_json(MARCH)}\n{make_play_json(FEBRUARY)}"},
    )

    assert [incremental.refresh(warehouse, inputs) for _ in range(3)] == [2, 1, 0]
    assert_same_rows(
        incremental.growth_by_day(warehouse),
        [(1, FEBRUARY, 1, 1), (2, FEBRUARY, 1, 2), (2, MARCH, 1, 1)],
    )
    assert warehouse[SONGPLAYS].read().select("songplay_id").distinct().count() == 3
    assert warehouse[LOAD_ERRORS].read().count() == 1


def test_refresh_after_two_failures_matches_rebuild_and_preserves_existing_fact_rows(
    spark, warehouse, tmp_path
):
    inputs = make_delivery(
        spark,
        tmp_path,
        [
            make_play_json(FEBRUARY),
            make_play_json(None),
            make_play_json(FEBRUARY, song="New"),
            "oops",
        ],
    )
    existing_plays_df = etl.build(warehouse, inputs)[SONGPLAYS].read()
    write_files(
        tmp_path / "logs",
        {
            "2025/03/b.json": f"{make_play_json(MARCH, 2)}\noops",
            "2025/04/c.json": make_play_json(FEBRUARY),
        },
    )
    new_song = {**SONG, "song_id": "S2", "title": "New", "artist_id": "A2"}
    write_files(
        tmp_path / "songs",
        {"N/new.json": json.dumps(new_song), "N/again.json": json.dumps(SONG)},
    )
    log_files.reload_prefix(warehouse, inputs.logs, f"{inputs.logs.uri()}2025/03/")

    for table_name in ("staging_songs", "artists"):
        with pytest.raises(Stopped):
            incremental.refresh(make_failing_warehouse(warehouse, table_name), inputs)
    with pytest.raises(runs.UnfinishedRunError, match="refresh"):
        etl.load(warehouse, inputs)
    assert incremental.refresh(warehouse, inputs) == 4
    assert_equals_rebuild(warehouse, inputs)
    assert_same_rows(
        incremental.plays_by_run(warehouse).filter("run_no = 1").drop("run_no"),
        existing_plays_df,
    )


def test_resumed_restatement_matches_rebuild_and_preserves_unaffected_play_ids(
    spark, warehouse, tmp_path
):
    inputs = make_delivery(spark, tmp_path, [make_play_json(FEBRUARY, 1)])
    march_dir = tmp_path / "logs/2025/03"
    withdrawn_log = "\n".join(
        [
            make_play_json(FEBRUARY, 1),
            make_play_json(MARCH, 2),
            make_play_json(None),
            "oops",
        ]
    )
    write_files(
        march_dir,
        {"withdrawn.json": withdrawn_log, "kept.json": make_play_json(MARCH, 3)},
    )
    unaffected_play_df = (
        etl.build(warehouse, inputs)[SONGPLAYS].read().filter("user_id = 3")
    )
    (march_dir / "withdrawn.json").unlink()
    write_files(march_dir, {"added.json": make_play_json(date(2025, 3, 9), 4)})

    prefix = f"{inputs.logs.uri()}2025/03/"
    with pytest.raises(Stopped):
        restatement.restate(
            make_failing_warehouse(warehouse, "songplays"), inputs.logs, prefix
        )
    report_df = restatement.restate(warehouse, inputs.logs, prefix)
    assert_same_rows(
        report_df.filter("rows_removed + rows_added > 0"), [("songplays", 4, 2, 1, 3)]
    )
    assert_equals_rebuild(warehouse, inputs)
    assert_same_rows(
        warehouse[SONGPLAYS].read().filter("user_id = 3"), unaffected_play_df
    )
    assert_same_rows(runs.loaded_files(warehouse, "log"), inputs.logs.files())


def test_resumed_replay_loads_each_overlong_record_exactly_once(
    spark, warehouse, tmp_path
):
    overlong_record = make_play_json(FEBRUARY, 2, userAgent="é" * 200)
    etl.build(
        warehouse,
        make_delivery(
            spark,
            tmp_path,
            [make_play_json(FEBRUARY), overlong_record, overlong_record, "oops"],
        ),
    )
    with pytest.raises(Stopped):
        replay.replay_overlong(make_failing_warehouse(warehouse, "load_errors"))
    recovered_df = replay.replay_overlong(warehouse).select("line_no", "user_agent")
    assert_same_rows(recovered_df, [(2, "é" * 128), (3, "é" * 128)])
    assert replay.replay_overlong(warehouse).isEmpty()
    assert count_table_rows(warehouse, [*CORE_TABLES, LOAD_ERRORS]) == [
        3,
        1,
        2,
        1,
        1,
        1,
        3,
        1,
    ]


def test_reload_overwrites_only_target_month_partition(spark, warehouse, tmp_path):
    logs_dir = tmp_path / "logs"
    staging_table = warehouse[STAGING_EVENTS]
    logs = JsonFolder(spark, str(logs_dir))
    write_files(
        logs_dir,
        {
            "2025/02/a.json": make_play_json(FEBRUARY, 1),
            "2025/03/b.json": f"{make_play_json(MARCH, 2)}\noops",
        },
    )
    log_files.reload_prefix(warehouse, logs, logs.uri())
    february_files = staging_table.read(["2025-02"]).inputFiles()

    write_files(
        logs_dir,
        {
            "2025/03/b.json": make_play_json(MARCH, 3),
            "2025/03/late.json": make_play_json(FEBRUARY, 4),
        },
    )
    for _ in range(2):
        log_files.reload_prefix(warehouse, logs, f"{logs.uri()}2025/03/")
        assert_same_rows(staging_table.read().select("user_id"), [(1,), (3,), (4,)])
    assert (
        february_files
        and staging_table.read(["2025-02"]).inputFiles() == february_files
    )
    assert warehouse[LOAD_ERRORS].read().isEmpty()
