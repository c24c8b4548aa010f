"""Replay quarantined log records whose only error is overlong text."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.plans import runs
from playmart.plans.incremental import load_star_increment
from playmart.schema import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.formats import LOG_FORMAT, RecordFormat
from playmart.sources.records import ParsedRecords
from playmart.warehouse import Warehouse

ORIGIN_COLUMNS = list(STAGING_EVENTS.origin)


def replay_overlong(
    warehouse: Warehouse, log_format: RecordFormat = LOG_FORMAT
) -> DataFrame:
    """Stage overlong records with text truncated to the column width, and return them with their file and line number.

    Records are read only from the quarantine table. Those from files already loaded into the star schema are
    loaded there too. The last step removes only the staged records from quarantine, so an interrupted replay
    neither loses nor duplicates records.
    """
    batch = runs.begin_run(warehouse, runs.REPLAY)
    staging = warehouse[STAGING_EVENTS]
    errors = warehouse[LOAD_ERRORS].current()
    is_overlong = (col("source") == log_format.source) & (col("reason") == "too_long")
    partitions = errors.partitions_holding(lambda df: df.filter(is_overlong))
    error_rows = errors.read(partitions)

    truncated = ParsedRecords(
        error_rows.filter(is_overlong).select(*ORIGIN_COLUMNS, "body"),
        replace(log_format, cut_text=True),
    )
    staging.append(truncated.good(*ORIGIN_COLUMNS), batch)
    recovered = staging.written_by(batch.writer).added()
    if runs.last_completed_load(warehouse):
        events_to_load = recovered.join(
            runs.loaded_files(warehouse, log_format.source), "file_path", "semi"
        )
        empty_events, empty_songs = (
            warehouse[spec].read_folders([]) for spec in (STAGING_EVENTS, STAGING_SONGS)
        )
        load_star_increment(warehouse, batch, events_to_load, empty_events, empty_songs)

    remaining = (
        error_rows.filter(is_overlong)
        .join(recovered, ORIGIN_COLUMNS, "anti")
        .unionByName(error_rows.filter(~is_overlong))
    )
    errors.replace(remaining, batch, partitions)
    return recovered
