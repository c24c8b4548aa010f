"""Refresh the warehouse incrementally by loading only new files."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from playmart.functions.epoch import date_of
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.plans import runs, steps
from playmart.plans.etl import RawInputs
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.records import ParsedRecords
from playmart.star import fact
from playmart.warehouse import Batch, Warehouse, commit_in_order


def refresh(warehouse: Warehouse, inputs: RawInputs) -> int:
    """Load new log and song files so that all tables match a full rebuild. Return the number of new files.

    Writes are append-only, and the warehouse may be empty. An interrupted refresh is resumed with the
    files it had staged. A log file already staged by another job is loaded into the star schema
    without being read again.
    """
    batch = runs.begin_run(warehouse, runs.REFRESH)
    _stage_new_files(warehouse, inputs, batch)

    staging = warehouse[STAGING_EVENTS]
    files = _files_of_run(warehouse, batch, inputs.log_format.source)
    new_events = lookup_join(
        staging.current().read(staging.partitions_of(files)),
        files,
        ["file_path"],
        "semi",
    )
    old_events = staging.current().read().join(files, "file_path", "anti")
    load_star_increment(
        warehouse,
        batch,
        new_events,
        old_events,
        warehouse[STAGING_SONGS].written_by(batch.writer).added(),
    )
    return (
        warehouse[runs.LOADED_FILES]
        .read()
        .filter(col("run_no") == batch.number)
        .count()
    )


def load_star_increment(
    warehouse: Warehouse,
    batch: Batch,
    new_events: DataFrame,
    old_events: DataFrame,
    new_catalog: DataFrame,
) -> None:
    """Append the missing dimension rows from newly staged data, then the fact rows for new plays and new matches.

    `old_events` is read only if songs or artists were added, since only then can old plays gain matches.
    """
    dimension_steps = steps.build_dimension_steps(new_events, new_catalog)
    steps.run_steps(
        warehouse,
        *(_exclude_existing_rows(warehouse, step) for step in dimension_steps),
        batch=batch,
    )
    if warehouse[SONGPLAYS].holds(batch):
        return

    songs, artists = (
        warehouse[spec].written_by(batch.writer) for spec in (SONGS, ARTISTS)
    )
    step, late_matches = steps.build_songplays_step(new_events, warehouse), []
    if songs.commit.added_rows:
        late_matches.append(
            fact.songplays(fact.plays(old_events), songs.added(), artists.read())
        )
    if artists.commit.added_rows:
        late_matches.append(
            fact.songplays(
                fact.plays(old_events), songs.previous().read(), artists.added()
            )
        )
    if late_matches:
        step = step._replace(
            rows=union_all([step.rows, *late_matches]), timed_like=None
        )
    steps.run_steps(warehouse, step, batch=batch)


def plays_by_run(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows added by each load or refresh, tagged with its `run_no`."""
    table = warehouse[SONGPLAYS]
    added = [
        (run_no, snapshot.added())
        for job in runs.LOADS
        for run_no, snapshot in table.batches_of(job).items()
    ]
    return union_all(
        df.withColumn("run_no", lit(number))
        for number, df in [(0, table.read_folders([])), *added]
    )


def growth_by_day(warehouse: Warehouse) -> DataFrame:
    """Return the added and resulting row counts for each run and each play date it added rows to.

    Late-arriving plays appear under their original dates, which shows consumers which daily reports to refresh.
    """
    table = warehouse[SONGPLAYS]
    play_date = date_of("start_time")

    def tag_play_dates(df: DataFrame, run_no: int, is_new: bool) -> DataFrame:
        return df.select(lit(run_no), play_date, lit(is_new)).toDF(
            "run_no", "play_date", "is_new"
        )

    tagged_dfs = [tag_play_dates(table.read_folders([]), 0, False)]
    for job in runs.LOADS:
        for run_no, snapshot in table.batches_of(job).items():
            if snapshot.commit.added_rows:
                tagged_dfs += [
                    tag_play_dates(snapshot.previous().read(), run_no, False),
                    tag_play_dates(snapshot.added(), run_no, True),
                ]
    return (
        union_all(tagged_dfs)
        .groupBy("run_no", "play_date")
        .agg(count_if("is_new").alias("rows_added"), count("*").alias("rows_after"))
        .filter("rows_added > 0")
    )


def _stage_new_files(warehouse: Warehouse, inputs: RawInputs, batch: Batch) -> None:
    if not (unstaged := inputs.unstaged(warehouse, batch)):
        return
    new_files = {
        record_format.source: raw.files().join(
            runs.loaded_files(warehouse, record_format.source), "file_path", "anti"
        )
        for raw, record_format in unstaged
    }
    commit_in_order(runs.prepare_loaded_files_write(warehouse, batch.number, new_files))

    with ExitStack() as stack:
        staging_steps = []
        for raw, record_format in unstaged:
            files, table = (
                _files_of_run(warehouse, batch, record_format.source),
                warehouse[record_format.table],
            )
            if table.spec.origin:
                staged_files = (
                    table.current()
                    .read(table.partitions_of(files))
                    .select("file_path")
                    .distinct()
                )
                files = files.join(staged_files, "file_path", "anti")
            step = steps.stage(
                stack.enter_context(ParsedRecords(raw.records(files), record_format))
            )
            staging_steps.append(
                step._replace(
                    set_aside=step.set_aside.subtract(warehouse[step.quarantine].read())
                )
            )
        steps.run_steps(warehouse, *staging_steps, batch=batch)


def _files_of_run(warehouse: Warehouse, batch: Batch, source: str) -> DataFrame:
    matches_run_and_source = (col("run_no") == batch.number) & (col("source") == source)
    return (
        warehouse[runs.LOADED_FILES]
        .read()
        .filter(matches_run_and_source)
        .select("file_path")
    )


def _exclude_existing_rows(
    warehouse: Warehouse, step: steps.LoadStep
) -> steps.LoadStep:
    rejected_rows = (
        step.set_aside.subtract(warehouse[step.quarantine].read())
        if step.quarantine
        else None
    )
    return step._replace(
        rows=step.rows.subtract(warehouse[step.table].read()), set_aside=rejected_rows
    )
