"""Load steps. Each step appends to one table and quarantines invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, to_json, when

from playmart.schema import (
    ARTISTS,
    LOAD_ERRORS,
    REJECTED_ROWS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from playmart.sources.records import ParsedRecords
from playmart.star import dimensions, fact
from playmart.warehouse import Batch, TableSpec, Warehouse, Write, commit_in_order


class LoadStep(NamedTuple):
    """Rows to append to a table and, optionally, rejected rows to quarantine.

    If the rows are expensive to compute and will be sorted by time, `timed_like` can supply a cheaper
    DataFrame with a similar time distribution.
    """

    table: TableSpec
    rows: DataFrame
    quarantine: TableSpec | None = None
    set_aside: DataFrame | None = None
    timed_like: DataFrame | None = None


class LoadAbortedError(ValueError):
    """Raised when a strict load encounters an invalid record or a row missing a required value."""

    def __init__(self, table: str, cause: dict):
        details = ", ".join(
            f"{name}={value!r}"
            for name, value in cause.items()
            if name not in ("body", "row_json")
        )
        super().__init__(f"load of {table} aborted: {details}")
        self.cause = cause


def stage(parsed: ParsedRecords) -> LoadStep:
    """Build the step that stages a source's valid records and routes invalid ones to `LOAD_ERRORS`."""
    return LoadStep(
        parsed.format.table, parsed.good("file_path"), LOAD_ERRORS, parsed.bad()
    )


def build_users_step(events: DataFrame) -> LoadStep:
    """Build the users load step. The table has no required columns, so no rows are quarantined."""
    return LoadStep(USERS, dimensions.users(events))


def build_songs_step(catalog: DataFrame) -> LoadStep:
    """Build the songs load step, quarantining rows with a null title or duration."""
    return LoadStep(
        SONGS,
        dimensions.songs(catalog),
        REJECTED_ROWS,
        _build_rejected_rows(dimensions.candidate_songs(catalog), SONGS),
    )


def build_artists_step(catalog: DataFrame) -> LoadStep:
    """Build the artists load step, quarantining rows with a null name."""
    rejected_df = _build_rejected_rows(dimensions.candidate_artists(catalog), ARTISTS)
    return LoadStep(ARTISTS, dimensions.artists(catalog), REJECTED_ROWS, rejected_df)


def build_time_step(events: DataFrame) -> LoadStep:
    """Build the time dimension load step from all events, not just plays."""
    return LoadStep(TIME, dimensions.time(events))


def build_dimension_steps(events: DataFrame, catalog: DataFrame) -> list[LoadStep]:
    return [
        build_users_step(events),
        build_songs_step(catalog),
        build_artists_step(catalog),
        build_time_step(events),
    ]


def build_songplays_step(events: DataFrame, warehouse: Warehouse) -> LoadStep:
    """Build the fact load step against the currently stored songs and artists, quarantining plays with no start time."""
    plays = fact.plays(events)
    songplays = fact.songplays(
        plays, warehouse[SONGS].read(), warehouse[ARTISTS].read()
    )
    return LoadStep(
        SONGPLAYS,
        songplays,
        REJECTED_ROWS,
        _build_rejected_rows(fact.plays_without_time(events), SONGPLAYS),
        plays,
    )


def run_steps(
    warehouse: Warehouse,
    *steps: LoadStep,
    batch: Batch | None = None,
    strict: bool = False,
    ahead: Sequence[Write] = (),
) -> None:
    """Run independent steps concurrently. Each commits separately, in the given order, after the writes in `ahead`.

    If `batch` is given, writes already committed for it are skipped. If `strict` is set, the first row that
    would be quarantined raises `LoadAbortedError` instead, after the preceding steps have committed.
    """
    writes = list(ahead)
    for step in steps:
        if warehouse[step.table].holds(batch):
            continue
        if step.quarantine and strict:
            if first_rejected := step.set_aside.orderBy(
                *step.quarantine.columns
            ).first():
                commit_in_order(*writes)
                raise LoadAbortedError(step.table.name, first_rejected.asDict())
        elif step.quarantine:
            # Steps share a quarantine table, so each needs its own writer name.
            quarantine_batch = (
                Batch(f"{batch.writer}/{step.table.name}", batch.number)
                if batch
                else None
            )
            writes.append(
                warehouse[step.quarantine].appending(step.set_aside, quarantine_batch)
            )
        writes.append(
            warehouse[step.table]
            .appending(step.rows, batch)
            .timed_like(step.timed_like)
        )
    commit_in_order(*writes)


def _build_rejected_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    first_null_column = coalesce(*(when(isnull(name), name) for name in table.required))
    return df.filter(~table.is_complete()).select(
        lit(table.name).alias("table_name"),
        first_null_column.alias("column_name"),
        to_json(struct("*")).alias("row_json"),
    )
