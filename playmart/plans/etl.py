"""Build the warehouse: reset it, stage both JSON sources, and load the dimension and fact tables.

Each step's commit records its run number, which is the only progress marker. It is committed
atomically with the data, so the two stay consistent if a run is interrupted.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from playmart.folder import Folder
from playmart.operators.frames import literal_rows, union_all
from playmart.plans import runs, steps
from playmart.plans.rematch import REMATCHED_CREDITS, WAITING_PLAYS
from playmart.schema import (
    CORE_TABLES,
    LOAD_ERRORS,
    REJECTED_ROWS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.dataset import read_tables
from playmart.sources.formats import LOG_FORMAT, SONG_FORMAT, RecordFormat
from playmart.sources.raw import JsonArchive, JsonFolder, RawSource
from playmart.sources.records import ParsedRecords
from playmart.warehouse import Batch, Warehouse

WRITER = runs.FULL_LOAD

# These tables describe rows of the core tables and would be stale after a reset.
_AUXILIARY_TABLES = (
    LOAD_ERRORS,
    REJECTED_ROWS,
    runs.LOADED_FILES,
    WAITING_PLAYS,
    REMATCHED_CREDITS,
)


@dataclass(frozen=True)
class RawInputs:
    """The raw log and song sources for a load."""

    logs: RawSource
    songs: RawSource
    log_format: RecordFormat = LOG_FORMAT

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        log_folder: str,
        song_folder: str,
        log_format: RecordFormat = LOG_FORMAT,
    ) -> RawInputs:
        """Create inputs from two directory trees: JSON Lines log files and single-record song files.

        Fails fast on a missing folder, before a build resets any tables.
        """
        for location in (log_folder, song_folder):
            if not Folder(spark, location).exists():
                raise FileNotFoundError(f"no input at {location}")
        return cls(
            JsonFolder(spark, log_folder),
            JsonFolder(spark, song_folder, whole_files=True),
            log_format,
        )

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> RawInputs:
        """Create inputs from the raw files archived in the `log_lines` and `song_files` tables under `data_dir`."""
        return cls(
            *map(JsonArchive, read_tables(spark, data_dir, "log_lines", "song_files"))
        )

    def unstaged(
        self, warehouse: Warehouse, batch: Batch
    ) -> list[tuple[RawSource, RecordFormat]]:
        """Return the (source, format) pairs that this batch has not staged yet."""
        sources = (self.logs, self.log_format), (self.songs, SONG_FORMAT)
        return [
            (raw, record_format)
            for raw, record_format in sources
            if not warehouse[record_format.table].holds(batch)
        ]


def build_from_folders(
    spark: SparkSession,
    log_folder: str,
    song_folder: str,
    location: str,
    strict: bool = False,
) -> Warehouse:
    """Build the warehouse at `location` from the JSON files in the log and song folders."""
    return build(
        Warehouse(spark, location),
        RawInputs.from_folders(spark, log_folder, song_folder),
        strict,
    )


def build(warehouse: Warehouse, inputs: RawInputs, strict: bool = False) -> Warehouse:
    """Reset the warehouse and run a full load of the inputs."""
    reset(warehouse)
    load(warehouse, inputs, strict)
    return warehouse


def reset(warehouse: Warehouse) -> None:
    """Drop the seven core tables if they exist, starting with the fact table, and recreate them empty.

    Streams that write to them restart from the beginning. The old data files are retired; `Warehouse.purge`
    deletes or lists them.
    """
    for spec in (*reversed(CORE_TABLES), *_AUXILIARY_TABLES):
        warehouse[spec].drop()
    for spec in CORE_TABLES:
        warehouse[spec].create()


def load(warehouse: Warehouse, inputs: RawInputs, strict: bool = False) -> None:
    """Run the seven load steps, resuming the last run if it was interrupted.

    Each step reads its sources in full and appends, so loading twice without a reset creates duplicates.
    Invalid records and incomplete rows are quarantined or, with `strict`, fail the run.
    """
    _run_full_load(warehouse, inputs, runs.begin_run(warehouse, WRITER), strict)


def resume(warehouse: Warehouse, inputs: RawInputs, strict: bool = False) -> list[str]:
    """Resume the last run and return the names of the tables that were pending. No-op if that run finished."""
    batch = runs.begin_run(warehouse, WRITER)
    if batch.number > 1 and not warehouse[STAGING_EVENTS].holds(batch):
        return []
    pending_tables = [
        spec.name for spec in CORE_TABLES if not warehouse[spec].holds(batch)
    ]
    _run_full_load(warehouse, inputs, batch, strict)
    return pending_tables


def load_star_schema(
    warehouse: Warehouse, batch: Batch | None = None, strict: bool = False
) -> None:
    """Transform all staged rows and append the results to the four dimensions, then to the fact table."""
    events = warehouse[STAGING_EVENTS].read()
    catalog = warehouse[STAGING_SONGS].read()
    steps.run_steps(
        warehouse,
        *steps.build_dimension_steps(events, catalog),
        batch=batch,
        strict=strict,
    )
    steps.run_steps(
        warehouse,
        steps.build_songplays_step(events, warehouse),
        batch=batch,
        strict=strict,
    )


def step_log(warehouse: Warehouse) -> DataFrame:
    """Return the row counts, finish time and duration of each load or refresh step completed since the last reset.

    Steps run concurrently but commit in order, so only `seconds` reflects a step's own processing time.
    """
    completed_steps, snapshot_dfs = [], []
    for (step_no, spec), job in product(enumerate(CORE_TABLES, start=1), runs.LOADS):
        for run_no, snapshot in warehouse[spec].batches_of(job).items():
            commit = snapshot.commit
            finished_at = datetime.fromisoformat(snapshot.commit.finished_at)
            completed_steps.append(
                (
                    run_no,
                    step_no,
                    spec.name,
                    commit.added_rows,
                    finished_at,
                    commit.seconds,
                )
            )
            snapshot_dfs.append(
                snapshot.read().select(
                    lit(run_no).alias("run_no"), lit(step_no).alias("step_no")
                )
            )
    join_keys = ["run_no", "step_no"]
    ddl = "run_no int, step_no int, table_name string, rows_added bigint, finished_at timestamp, seconds double"
    log = literal_rows(warehouse.spark, completed_steps, ddl)
    counts = union_all(snapshot_dfs or [log]).groupBy(*join_keys).count()
    rows_after = zeroifnull("count").alias("rows_after")
    return log.join(counts, join_keys, "left").select(
        *join_keys, "table_name", "rows_added", rows_after, "finished_at", "seconds"
    )


def _run_full_load(
    warehouse: Warehouse, inputs: RawInputs, batch: Batch, strict: bool
) -> None:
    with ExitStack() as stack:
        unstaged = [
            stack.enter_context(ParsedRecords(raw.records(), record_format))
            for raw, record_format in inputs.unstaged(warehouse, batch)
        ]
        if unstaged:
            files_write = runs.prepare_loaded_files_write(
                warehouse,
                batch.number,
                {parsed.format.source: parsed.files() for parsed in unstaged},
            )
            steps.run_steps(
                warehouse,
                *map(steps.stage, unstaged),
                batch=batch,
                strict=strict,
                ahead=[files_write],
            )
    load_star_schema(warehouse, batch, strict)
