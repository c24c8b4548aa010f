"""Data quality checks exposed as queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import union_all
from playmart.plans import etl
from playmart.quality import keys, matching, raw_input, staging
from playmart.schema import (
    ARTISTS,
    LOAD_ERRORS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.session import side_by_side
from playmart.sources.dataset import read_table, read_tables
from playmart.sources.formats import LOG_FORMAT, SONG_FORMAT
from playmart.sources.raw import JsonArchive
from playmart.sources.records import ParsedRecords
from playmart.star import dimensions, fact
from playmart.warehouse import TableSpec, Warehouse


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw record that would abort a strict load, with its source location and error reason.

    The reason is `malformed`, `bad_number` or `too_long`. The raw body is retained so the producer can fix it.
    """
    errors = (
        _parsed_logs(spark, data_dir)
        .bad()
        .unionByName(_parsed_songs(spark, data_dir).bad())
    )
    return Warehouse.scratch(spark).publish(LOAD_ERRORS, errors)


def song_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog strings that are truncated on load, with their truncated values.

    Truncation is silent, and a truncated title no longer matches the plays that reference it.
    """
    return raw_input.truncated_values(_parsed_songs(spark, data_dir))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the JSON keys and types in the raw log with the declared schema.

    The load ignores unknown keys, so a renamed field would silently become null. `first_file` shows where each
    key and type first appears.
    """
    return raw_input.schema_drift(read_table(spark, data_dir, "log_lines"), LOG_FORMAT)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days late events arrive in the log files.

    This shows how long daily metrics keep changing. Returns one row per file date and delay.
    """
    return raw_input.late_arrivals(_parsed_logs(spark, data_dir).good("file_path"))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables.

    Null counts, distinct counts and string lengths reveal a bad batch before it reaches the star schema.
    """
    specs = (STAGING_EVENTS, STAGING_SONGS)
    return union_all(
        staging.profile(read_table(spark, data_dir, spec.name), spec) for spec in specs
    )


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's item sequence.

    Returns one row per range of missing item numbers, with inclusive bounds.
    """
    return staging.session_item_gaps(read_table(spark, data_dir, "staging_events"))


def not_null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to insert the unfiltered song, artist and fact rows, and report NOT NULL violations.

    Returns one row per required column. A single null in any of them fails the write and leaves that table empty.
    """
    events, catalog = read_tables(spark, data_dir, "staging_events", "staging_songs")
    warehouse = Warehouse.scratch(spark)
    plays = fact.candidate_plays(events)
    fact_rows = fact.songplays(
        plays, dimensions.songs(catalog), dimensions.artists(catalog)
    )
    inserts = [
        (warehouse[SONGS], dimensions.candidate_songs(catalog)),
        (warehouse[ARTISTS], dimensions.candidate_artists(catalog)),
        (warehouse[SONGPLAYS], fact_rows, plays),
    ]
    with side_by_side(
        spark, lambda insert: keys.try_append(*insert), inserts
    ) as reports:
        return union_all(reports)


def warehouse_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the raw JSON and count the rows that violate each declared constraint.

    This is the main post-load check. The other key reports list the offending values.
    """
    return keys.constraint_report(
        etl.build(Warehouse.scratch(spark), etl.RawInputs.from_archive(spark, data_dir))
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys in freshly built dimensions.

    Keys are declared but not enforced, and each duplicate fans out the fact rows that join to it.
    """
    events, songs, artists = _events_and_dimensions(spark, data_dir)
    dimension_tables = [
        (dimensions.users(events), USERS),
        (songs, SONGS),
        (artists, ARTISTS),
        (dimensions.time(events), TIME),
    ]
    return union_all(
        keys.find_duplicate_keys(df, spec) for df, spec in dimension_tables
    )


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in the existing fact table that have no matching dimension row.

    An inner join drops these plays. Their first and last start times help identify the load that introduced them.
    """
    songplays = read_table(spark, data_dir, "past_songplays")
    dimension_tables = _existing_dimensions(spark, data_dir)
    return union_all(
        keys.find_orphan_keys(songplays, df, *spec.primary_key)
        for df, spec in dimension_tables
    )


def star_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate and missing dimension keys affect row counts in joins with the existing fact table.

    Returns one row per dimension and one for all three combined.
    """
    return keys.star_fanout(
        read_table(spark, data_dir, "past_songplays"),
        _existing_dimensions(spark, data_dir),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged events with the fact load, by day.

    Each event is classified as non-play, incomplete, unmatched or matched, and the four counts sum to the total.
    `fact_rows` is the number of rows the matched events produce.
    """
    return matching.reconciliation(*_events_and_dimensions(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plays that the fact load drops.

    `missing` indicates whether the title, the artist or both are absent from the catalog.
    """
    return matching.unmatched_plays(*_events_and_dimensions(spark, data_dir))


def title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate titles that cause join fan-out in the fact load.

    Compare `joined_rows` with `plays` to see how much each title inflates reports.
    """
    events, catalog = read_tables(spark, data_dir, "staging_events", "staging_songs")
    return matching.title_fanout(events, dimensions.songs(catalog))


def cross_artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fact rows that attribute a song to the wrong artist.

    Titles and artist names are matched independently, so a song can be paired with an artist who never recorded it.
    This affects any payments based on play counts.
    """
    return matching.cross_artist_pairs(*_events_and_dimensions(spark, data_dir))


def _parsed_logs(spark: SparkSession, data_dir: str) -> ParsedRecords:
    return ParsedRecords(read_table(spark, data_dir, "log_lines"), LOG_FORMAT)


def _parsed_songs(spark: SparkSession, data_dir: str) -> ParsedRecords:
    return ParsedRecords(
        JsonArchive(read_table(spark, data_dir, "song_files")).records(), SONG_FORMAT
    )


def _events_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    events, catalog = read_tables(spark, data_dir, "staging_events", "staging_songs")
    return events, dimensions.songs(catalog), dimensions.artists(catalog)


def _existing_dimensions(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, TableSpec]]:
    return [
        (read_table(spark, data_dir, f"past_{spec.name}"), spec)
        for spec in (USERS, SONGS, ARTISTS)
    ]
