"""Warehouse jobs exposed as queries over a directory of input tables.

The input is never modified. Each query creates a new warehouse in the shared folder and returns
the data it wrote there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit, monotonically_increasing_id

from playmart.operators.frames import literal_rows, union_all
from playmart.plans import (
    consolidation,
    erasure,
    etl,
    log_files,
    maintenance,
    rematch,
    replay,
    steps,
    upserts,
)
from playmart.schema import (
    ARTISTS,
    CORE_TABLES,
    LOAD_ERRORS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.scratch import scratch_path
from playmart.sources.dataset import read_table, read_tables, create_working_copy
from playmart.sources.formats import LOG_FORMAT, SONG_FORMAT, RecordFormat
from playmart.sources.raw import JsonArchive
from playmart.sources.records import ParsedRecords
from playmart.star import dimensions, fact, flat
from playmart.star.level_history import LEVEL_HISTORY, level_history
from playmart.warehouse import Warehouse

_RANGES = {
    SONGPLAYS.name: "start_time >= '2024-12-02' AND start_time < '2024-12-09'",
    SONGS.name: "year BETWEEN 1990 AND 1999",
}


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven tables from the raw JSON and return the fact table.

    All other jobs build on this load. `etl.build_from_folders` and the `build` command run the same
    steps on directory trees of JSON files.
    """
    return etl.build(
        Warehouse.scratch(spark), etl.RawInputs.from_archive(spark, data_dir)
    )[SONGPLAYS].read()


def etl_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the row counts, finish time and duration of each step.

    Operators can use this log to track a run's progress and find slow steps.
    """
    return etl.step_log(
        etl.build(Warehouse.scratch(spark), etl.RawInputs.from_archive(spark, data_dir))
    )


def etl_rerun_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same inputs twice without a reset, and return the step log showing table growth.

    Every step appends, so the second run adds eight times as many fact rows as the first and doubles the other six tables.
    """
    inputs = etl.RawInputs.from_archive(spark, data_dir)
    warehouse = etl.build(Warehouse.scratch(spark), inputs)
    etl.load(warehouse, inputs)
    return etl.step_log(warehouse).drop("seconds")


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a copy of the existing warehouse, and report each table's row count before and after.

    A reset precedes a full build. `rows_before` is null for a table that did not exist.
    """
    warehouse = create_working_copy(
        spark,
        data_dir,
        staging_events=STAGING_EVENTS,
        staging_songs=STAGING_SONGS,
        past_users=USERS,
        past_songs=SONGS,
        past_artists=ARTISTS,
        past_songplays=SONGPLAYS,
    )
    counts_before = _table_row_counts(warehouse, "rows_before")
    etl.reset(warehouse)
    warehouse.register_views()
    table_columns = [
        (spec.name, ",".join(spark.table(spec.name).columns)) for spec in CORE_TABLES
    ]
    return (
        literal_rows(spark, table_columns, "table_name string, column_names string")
        .join(counts_before, "table_name", "left")
        .join(_table_row_counts(warehouse, "rows_after"), "table_name")
        .select("table_name", "rows_before", "rows_after", "column_names")
    )


def stage_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the activity log and quarantine invalid records.

    Fields are renamed and cast to the staging schema, and each record is validated as a whole. Duplicates are kept.
    """
    return _stage_archive(read_table(spark, data_dir, "log_lines"), LOG_FORMAT)


def stage_song_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the song files, truncating text to the column width and quarantining invalid records.

    The log load rejects overlong text; here it is truncated so that a long name does not cause a song to be dropped.
    """
    return _stage_archive(read_table(spark, data_dir, "song_files"), SONG_FORMAT)


def strict_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only log files with no invalid lines, and return the load status of every file.

    Files are rejected in full, so they can be fixed and resubmitted without creating duplicates.
    """
    return log_files.load_clean_files(
        Warehouse.scratch(spark), JsonArchive(read_table(spark, data_dir, "log_lines"))
    )


def users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users dimension from the staged log.

    It has one row per distinct combination of user, name, gender and level, so `user_id` is not unique.
    """
    return _run_step_and_read(
        steps.build_users_step(read_table(spark, data_dir, "staging_events"))
    )


def songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songs dimension from the staged catalog.

    It has one row per distinct variant of a song and is sorted by year. Songs missing a title or a
    duration are quarantined.
    """
    return _run_step_and_read(
        steps.build_songs_step(read_table(spark, data_dir, "staging_songs"))
    )


def artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artists dimension from the staged catalog.

    It has one row per distinct variant of an artist. Artists missing a name are quarantined.
    """
    return _run_step_and_read(
        steps.build_artists_step(read_table(spark, data_dir, "staging_songs"))
    )


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension from the staged log.

    Each distinct event timestamp, at one-second precision, is split into calendar units for reports to group by.
    """
    return _run_step_and_read(
        steps.build_time_step(read_table(spark, data_dir, "staging_events"))
    )


def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load songs and artists from the staged catalog, then the fact table from the staged log.

    A play produces one row per combination of song (matched on title) and artist (matched on name). IDs are unique
    but not consecutive, and rows are stored in time order.
    """
    events, catalog = read_tables(spark, data_dir, "staging_events", "staging_songs")
    warehouse = Warehouse.scratch(spark)
    steps.run_steps(
        warehouse, steps.build_songs_step(catalog), steps.build_artists_step(catalog)
    )
    steps.run_steps(warehouse, steps.build_songplays_step(events, warehouse))
    return warehouse[SONGPLAYS].read()


def male_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male users with SQL over a `users` view built from the staged log.

    A user with multiple dimension rows is counted once.
    """
    dimensions.users(
        read_table(spark, data_dir, "staging_events")
    ).createOrReplaceTempView(USERS.name)
    return spark.sql(
        "SELECT count(*) AS male_users FROM (SELECT DISTINCT user_id FROM users WHERE gender = 'M')"
    )


def mobile_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mobile user agents with SQL over a `songplays` view built from the staging tables.

    Changes to the mobile app must stay compatible with these clients. Matching is case-insensitive for ASCII only.
    """
    songplays = _build_fact_from_staging(spark, data_dir).select(
        monotonically_increasing_id().alias(SONGPLAYS.identity), "*"
    )
    songplays.createOrReplaceTempView(SONGPLAYS.name)
    return spark.sql(
        "SELECT DISTINCT user_agent FROM songplays WHERE user_agent RLIKE '(?i)mobile'"
    )


def warehouse_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register SQL views once, and report their row counts as the warehouse is staged, loaded, reopened and reset.

    Analysts do not need to re-register a table after a load. `rows_in_range` counts one week of plays and one
    decade of songs; those scans skip data outside the range.
    """
    warehouse = Warehouse.scratch(spark)
    etl.reset(warehouse)
    warehouse.register_views()
    counts = _count_rows_via_sql(spark, "created")

    staging_steps = [
        steps.LoadStep(spec, read_table(spark, data_dir, spec.name))
        for spec in (STAGING_EVENTS, STAGING_SONGS)
    ]
    steps.run_steps(warehouse, *staging_steps)
    counts += _count_rows_via_sql(spark, "staged")
    etl.load_star_schema(warehouse)
    counts += _count_rows_via_sql(spark, "filled")

    other_session = spark.newSession()
    Warehouse(other_session, warehouse.location).register_views()
    counts += _count_rows_via_sql(other_session, "reopened")
    etl.reset(warehouse)
    counts += _count_rows_via_sql(spark, "reset")
    return literal_rows(
        spark,
        counts,
        "moment string, table_name string, row_count bigint, rows_in_range bigint",
    )


def warehouse_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the existing star schema, staged rows and raw files into one star schema with valid keys.

    Joins then neither drop nor duplicate plays. Each stored play is returned with the user's current level, the
    song title and the artist name.
    """
    warehouse = Warehouse.scratch(spark)
    table_names = (
        "past_songplays",
        "past_users",
        "past_songs",
        "past_artists",
        "staging_events",
        "staging_songs",
    )
    existing = consolidation.ExistingData(*read_tables(spark, data_dir, *table_names))
    known = consolidation.consolidate(
        warehouse, existing, etl.RawInputs.from_archive(spark, data_dir)
    )
    return flat.with_attributes(
        warehouse[SONGPLAYS].read(),
        warehouse[USERS].read().selectExpr("user_id", "level AS current_level"),
        warehouse[SONGS].read().select("song_id", "title"),
        warehouse[ARTISTS].read().select("artist_id", "name"),
        known=known,
    )


def songplays_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the existing star schema as a denormalized Parquet table for reporting tools.

    Each play appears exactly once, regardless of how many dimension rows match its keys.
    """
    star_tables = read_tables(
        spark, data_dir, "past_songplays", "past_users", "past_songs", "past_artists"
    )
    return flat.export(flat.flat_songplays(*star_tables), scratch_path(spark, "export"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log, then replay the quarantined records whose only error is overlong text.

    Returns every record that was quarantined, with its staged values if it was recovered.
    """
    warehouse = Warehouse.scratch(spark)
    with ParsedRecords(read_table(spark, data_dir, "log_lines"), LOG_FORMAT) as parsed:
        steps.run_steps(warehouse, steps.stage(parsed))
    columns = "user_id", "session_id", "ts", "page", "song", "artist", "user_agent"
    recovered = replay.replay_overlong(warehouse).select(
        *replay.ORIGIN_COLUMNS, lit("recovered").alias("outcome"), *columns
    )
    quarantined = (
        warehouse[LOAD_ERRORS]
        .read()
        .select(*replay.ORIGIN_COLUMNS, lit("quarantined").alias("outcome"))
    )
    return recovered.unionByName(quarantined, allowMissingColumns=True)


def songplays_append_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged plays to the existing fact table with consecutive, deterministic IDs.

    These IDs allow a rerun to be compared with the original load row by row. Only the appended rows are returned.
    """
    warehouse = create_working_copy(spark, data_dir, past_songplays=SONGPLAYS)
    plays = fact.plays(read_table(spark, data_dir, "staging_events"))
    return maintenance.append_with_dense_ids(
        warehouse, _build_fact_from_staging(spark, data_dir), timed_like=plays
    )


def songplays_sorted_layout(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-08-01",
    end: str = "2024-08-15",
) -> DataFrame:
    """Write the fact table sorted by time and read the plays in [`start`, `end`) with data skipping.

    Most queries on plays filter by time range, so their cost should scale with the size of that range.
    """
    songplays = Warehouse.scratch(spark)[SONGPLAYS]
    maintenance.write_sorted(
        songplays.current(), read_table(spark, data_dir, "past_songplays")
    )
    return songplays.read_range(start, end)


def songs_sorted_layout(
    spark: SparkSession, data_dir: str, first_year: int = 1990, last_year: int = 1999
) -> DataFrame:
    """Write the songs sorted by year and read a range of years with data skipping.

    Both bounds are inclusive.
    """
    songs = Warehouse.scratch(spark)[SONGS]
    maintenance.write_sorted(songs.current(), read_table(spark, data_dir, "past_songs"))
    return songs.read_range(first_year, last_year + 1)


def time_dim_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension from the staged log, then backfill timestamps from the existing fact table.

    Without the backfill, a join to the time dimension would drop those plays. Only the backfilled rows are returned.
    """
    events, songplays = read_tables(spark, data_dir, "staging_events", "past_songplays")
    warehouse = Warehouse.scratch(spark)
    steps.run_steps(warehouse, steps.build_time_step(events))
    return maintenance.backfill_time(warehouse, songplays)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest logged state of each user into the existing users dimension.

    The result has one row per user, which prevents join fan-out. `action` records the merge outcome for each user.
    """
    warehouse = create_working_copy(spark, data_dir, past_users=USERS)
    return upserts.merge_users(warehouse, read_table(spark, data_dir, "staging_events"))


def songs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged catalog into the existing songs dimension.

    The result has one row per song, and no song is deleted. `action` records the merge outcome for each song.
    """
    warehouse = create_working_copy(spark, data_dir, past_songs=SONGS)
    return upserts.merge_songs(warehouse, read_table(spark, data_dir, "staging_songs"))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's free and paid periods as a type 2 slowly changing dimension.

    It supports point-in-time lookups of a user's level. `valid_to` is exclusive, and null for the current period.
    """
    history = level_history(read_table(spark, data_dir, "staging_events"))
    return Warehouse.scratch(spark).publish(LEVEL_HISTORY, history)


def songplays_dedup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the existing fact table.

    Each group of rows that differ only by ID keeps its lowest ID. `copies` is the size of the group.
    """
    return maintenance.remove_repeated_plays(
        create_working_copy(spark, data_dir, past_songplays=SONGPLAYS)
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from copies of the staged log, the users dimension and the fact table.

    The result has one row per table and serves as the audit record of the deletion.
    """
    warehouse = create_working_copy(
        spark,
        data_dir,
        staging_events=STAGING_EVENTS,
        past_users=replace(USERS, name="past_users"),
        past_songplays=replace(SONGPLAYS, name="past_songplays"),
    )
    return erasure.erase_closed_accounts(warehouse).require_complete()


def late_catalog_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defer plays with no match in the staged catalog, then rematch them after adding the new song files.

    New releases are often played before they reach the catalog, and the fact load alone would drop those plays. Only the
    recovered fact rows are returned.
    """
    events, catalog, song_files = read_tables(
        spark, data_dir, "staging_events", "staging_songs", "song_files"
    )
    warehouse = Warehouse.scratch(spark)
    rematch.defer_unmatched_plays(
        warehouse, events, dimensions.songs(catalog), dimensions.artists(catalog)
    )
    updated_catalog = catalog.unionByName(_stage_archive(song_files, SONG_FORMAT))
    recovered = rematch.rematch_waiting_plays(
        warehouse,
        dimensions.songs(updated_catalog),
        dimensions.artists(updated_catalog),
    )
    return recovered.select(*fact.FACT_COLUMNS)


def _stage_archive(archive: DataFrame, record_format: RecordFormat) -> DataFrame:
    with ParsedRecords(JsonArchive(archive).records(), record_format) as parsed:
        return _run_step_and_read(steps.stage(parsed))


def _run_step_and_read(step: steps.LoadStep) -> DataFrame:
    warehouse = Warehouse.scratch(step.rows.sparkSession)
    steps.run_steps(warehouse, step)
    return warehouse[step.table].read()


def _build_fact_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = read_tables(spark, data_dir, "staging_events", "staging_songs")
    return fact.songplays(
        fact.plays(events), dimensions.songs(catalog), dimensions.artists(catalog)
    )


def _count_rows_via_sql(spark: SparkSession, moment: str) -> list[Row]:
    def build_count_query(table: str) -> str:
        range_count_sql = (
            f"(SELECT count(*) FROM {table} WHERE {_RANGES[table]})"
            if table in _RANGES
            else "NULL"
        )
        return f"SELECT '{moment}', '{table}', count(*), {range_count_sql} FROM {table}"

    return spark.sql(
        " UNION ALL ".join(build_count_query(spec.name) for spec in CORE_TABLES)
    ).collect()


def _table_row_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    counts = (
        table.read().agg(lit(name), count("*"))
        for name, table in warehouse.tables().items()
    )
    return union_all(df.toDF("table_name", count_column) for df in counts)
