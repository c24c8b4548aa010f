"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries, ordering and restarts.

All events and log lines are synthetic.
"""

import os
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql.functions import col, lit, sha2

from playmart.definitions import statement
from playmart.functions.epoch import DAY_MS, MINUTE_MS, midnight_ms
from playmart.operators.frames import literal_rows
from playmart.plans import etl, steps
from playmart.schema import LOAD_ERRORS, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS
from playmart.sources.dataset import read_table
from playmart.streaming import behaviour, counters, inputs, loading, state
from playmart.streaming.state import MicroBatchRows
from playmart.warehouse import Warehouse
from tests.support import (
    assert_fact_rows_match,
    assert_same_rows,
    make_table_df,
    count_rows_scanned,
    run_sql,
    make_failing_audit,
    write_files,
    write_parquet,
)

MONDAY_MS = midnight_ms(date(2025, 1, 6))


@pytest.fixture(scope="module")
def shuffled_events(odd_dir, tmp_path_factory):
    """Return a directory of shuffled edge-case events in three unevenly sized files, plus one empty file."""
    events = run_sql(odd_dir, "FROM staging_events").to_pylist()
    random.Random(12).shuffle(events)
    events_dir = tmp_path_factory.mktemp("events")
    for file_index, rows in enumerate(
        [events[:150], events[150:500], events[500:], []]
    ):
        write_parquet(events_dir / f"{file_index}.parquet", "staging_events", rows)
    return str(events_dir)


def catch_up_with_restart(job, events_dir, warehouse, last_table):
    """Fail a job between the commits of its second micro-batch, then restart it from its persisted state."""
    stream = inputs.arriving_events(warehouse.spark, events_dir, files_per_batch=1)
    failing_warehouse = Warehouse(
        warehouse.spark,
        warehouse.location,
        make_failing_audit(last_table.name, after=1),
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(stream, failing_warehouse)
    return job.catch_up(stream, warehouse)


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (loading.DEDUP_EVENTS_JOB, loading.DISTINCT_EVENTS),
        (counters.HOURLY_PLAYS_JOB, counters.HOURLY_LISTENERS),
        (counters.TRENDING_SONGS_JOB, counters.SLIDE_PLAYS),
        (behaviour.LISTENING_SPELLS_JOB, behaviour.LISTENING_SPELLS),
        (behaviour.ADVERT_CONVERSIONS_JOB, behaviour.FUNNEL_EVENTS),
    ],
    ids=lambda value: value.name,
)
def test_restarted_job_processes_events_exactly_once(
    odd_dir, shuffled_events, warehouse, job, last_table
):
    result_df = catch_up_with_restart(job, shuffled_events, warehouse, last_table)
    assert_same_rows(result_df, run_sql(odd_dir, statement(f"stream_{job.name}")))


def test_restarted_users_job_keeps_latest_record_per_user(
    odd_dir, shuffled_events, warehouse
):
    users_df = catch_up_with_restart(
        loading.USERS_CURRENT_JOB, shuffled_events, warehouse, loading.CURRENT_USERS
    )
    assert_same_rows(
        users_df.select(*USERS.columns, "ts"),
        run_sql(odd_dir, statement("stream_users_current")),
    )


def test_restarted_songplays_job_keeps_ids_unique(
    spark, odd_dir, shuffled_events, warehouse
):
    catalog_df = read_table(spark, odd_dir, "staging_songs")
    steps.run_steps(
        warehouse,
        steps.build_songs_step(catalog_df),
        steps.build_artists_step(catalog_df),
    )
    fact_df = catch_up_with_restart(
        loading.SONGPLAYS_JOB, shuffled_events, warehouse, SONGPLAYS
    )
    assert_fact_rows_match(fact_df, run_sql(odd_dir, statement("fact_rows")))


def test_new_log_files_are_ingested_once_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    logs_dir = write_files(
        tmp_path / "logs", {"2025/02/a.json": '{"ts": 1}\n\noops\n{"ts": 4}'}
    )
    stream = inputs.arriving_log_lines(spark, logs_dir)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        loading.LOG_INGEST_JOB.catch_up(
            stream,
            Warehouse(spark, warehouse.location, make_failing_audit("staging_events")),
        )
    write_files(tmp_path / "logs", {"2025/03/b.json": '{"ts": 1}\n{"ts": 2}'})

    loading.LOG_INGEST_JOB.catch_up(stream, warehouse)
    staged_df = warehouse[STAGING_EVENTS].current().read()
    assert_same_rows(
        staged_df.select("line_no", "ts"), [(1, 1), (4, 4), (1, 1), (2, 2)]
    )
    assert_same_rows(
        warehouse[LOAD_ERRORS].read().select("line_no", "body"), [(3, "oops")]
    )

    write_files(tmp_path / "logs", {"2025/01/found_later.json": "{}"})
    os.utime(tmp_path / "logs/2025/01/found_later.json", (1, 1))
    assert loading.LOG_INGEST_JOB.catch_up(stream, warehouse).count() == 5


def test_stream_repopulates_table_after_reset(spark, warehouse, tmp_path):
    play = {
        "page": "NextSong",
        "user_id": 1,
        "ts": MONDAY_MS,
        "song": "Hit",
        "artist": "Star",
    }
    song = {
        "song_id": "S1",
        "title": "Hit",
        "duration": 1.0,
        "artist_id": "A1",
        "artist_name": "Star",
    }
    write_parquet(tmp_path / "events/0.parquet", "staging_events", [play])
    for _ in range(2):
        etl.reset(warehouse)
        catalog_df = make_table_df(spark, STAGING_SONGS, [song])
        steps.run_steps(
            warehouse,
            steps.build_songs_step(catalog_df),
            steps.build_artists_step(catalog_df),
        )
        stream = inputs.arriving_events(spark, str(tmp_path / "events"))
        assert loading.SONGPLAYS_JOB.catch_up(stream, warehouse).count() == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_lookup_scans_only_matching_partitions_and_time_ranges(
    spark, warehouse
):
    table = warehouse[loading.DISTINCT_EVENTS]
    tuesday_ms = MONDAY_MS + DAY_MS
    for user_id, ts in [
        (None, MONDAY_MS),
        (2, MONDAY_MS + 9),
        (2, tuesday_ms),
        (1, tuesday_ms + DAY_MS),
    ]:
        table.append(
            make_table_df(spark, STAGING_EVENTS, [{"user_id": user_id, "ts": ts}])
        )
    batch = MicroBatchRows(
        make_table_df(
            spark, STAGING_EVENTS, [{"ts": MONDAY_MS}, {"user_id": 1, "ts": tuesday_ms}]
        ),
        2,
    )
    day_ranges = [
        Row(day=day, first=ts, last=ts)
        for day, ts in [("2025-01-06", MONDAY_MS), ("2025-01-07", tuesday_ms)]
    ]
    assert (
        count_rows_scanned(
            loading.find_duplicate_candidates(table.current(), batch, day_ranges)
        )
        == 1
    )


def make_numbered_events(spark, count, ts):
    """Build distinct events in two input partitions. `ts` may reference the row index column, `id`."""
    columns = {
        name: lit(None).cast(data_type)
        for name, data_type in STAGING_EVENTS.columns.items()
    }
    columns |= {"ts": ts, "song": sha2(col("id").cast("string"), 512)}
    return spark.range(count, numPartitions=2).withColumns(columns).drop("id")


@pytest.mark.parametrize("max_keys", [0, state.MAX_BROADCAST_KEYS])
def test_edge_case_events_are_deduplicated_when_only_some_days_are_repartitioned(
    odd_dir, shuffled_events, warehouse, monkeypatch, max_keys
):
    monkeypatch.setattr(loading, "MIN_EVENTS_PER_FILE", 1)
    monkeypatch.setattr(loading, "MAX_SMALL_OPEN_FILES", 3)
    monkeypatch.setattr(state, "MAX_BROADCAST_KEYS", max_keys)
    result_df = catch_up_with_restart(
        loading.DEDUP_EVENTS_JOB, shuffled_events, warehouse, loading.DISTINCT_EVENTS
    )
    assert_same_rows(result_df, run_sql(odd_dir, statement("stream_dedup_events")))


@pytest.mark.parametrize("max_keys", [0, state.MAX_BROADCAST_KEYS])
def test_deduplication_keeps_distinct_rows_on_hash_collision(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(state, "MAX_BROADCAST_KEYS", max_keys)
    # The hash skips nulls, so rows with the same value in different columns collide.
    new_rows = [("a", None), (None, "a"), (None, "b"), (None, None), ("c", "d")]
    existing_rows = [("b", None), ("e", "f")]
    batch_df, existing_df = (
        literal_rows(spark, rows, "x string, y string")
        for rows in (new_rows + new_rows[:2] + existing_rows, existing_rows)
    )
    assert_same_rows(
        MicroBatchRows(batch_df, batch_df.count()).sifted_against(existing_df), new_rows
    )


def test_replay_table_emits_all_rows_in_multiple_batches(spark, tiny_dir, tmp_path):
    batch_sizes = []
    writer = inputs.replay_table(spark, tiny_dir, "staging_events").writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    counting_writer.trigger(availableNow=True).start().awaitTermination()
    assert (
        len(batch_sizes) >= 3
        and sum(batch_sizes) == read_table(spark, tiny_dir, "staging_events").count()
    )
