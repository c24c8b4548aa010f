"""Run state shared by the jobs that load the star schema: completed runs and the files they loaded.

A job commits its first and last tables with the same batch number. If the numbers differ, the job was
interrupted, and no other job can run until it completes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.operators.frames import union_all
from playmart.schema import LOAD_ERRORS, SONGPLAYS, STAGING_EVENTS
from playmart.warehouse import Batch, TableSpec, Warehouse, Write

FULL_LOAD = "load"
REFRESH = "refresh"
RESTATEMENT = "restate"
REPLAY = "replay"
# Full loads and refreshes share one sequence of run numbers.
LOADS = (FULL_LOAD, REFRESH)
_LAST_TABLES = {
    FULL_LOAD: SONGPLAYS,
    REFRESH: SONGPLAYS,
    RESTATEMENT: SONGPLAYS,
    REPLAY: LOAD_ERRORS,
}

# Manifest of the raw files that have been loaded into the star schema.
LOADED_FILES = TableSpec(
    "loaded_files",
    {"run_no": "int", "source": "string", "file_path": "string"},
    partition_by="concat(run_no, '-', source)",
)


class UnfinishedRunError(RuntimeError):
    """Raised when another job was interrupted and must be rerun first."""


def begin_run(warehouse: Warehouse, job: str) -> Batch:
    """Return the batch for a job's next run, reusing the previous batch if that run was interrupted."""
    for other_job, last_table in _LAST_TABLES.items():
        if other_job != job and warehouse[STAGING_EVENTS].last_batch(
            other_job
        ) > warehouse[last_table].last_batch(other_job):
            raise UnfinishedRunError(
                f"{other_job} stopped midway in {warehouse.location}; run it again first"
            )
    last_completed = (
        last_completed_load(warehouse)
        if job in LOADS
        else warehouse[_LAST_TABLES[job]].last_batch(job)
    )
    return Batch(job, last_completed + 1)


def last_completed_load(warehouse: Warehouse) -> int:
    return max(map(warehouse[SONGPLAYS].last_batch, LOADS))


def loaded_files(
    warehouse: Warehouse, source: str, manifest_df: DataFrame | None = None
) -> DataFrame:
    """Return each `file_path` that completed runs loaded from a source. `manifest_df` defaults to the current manifest."""
    entries = warehouse[LOADED_FILES].read() if manifest_df is None else manifest_df
    is_loaded = (col("source") == source) & (
        col("run_no") <= last_completed_load(warehouse)
    )
    return entries.filter(is_loaded).select("file_path")


def build_loaded_file_rows(run_no: int, source: str, files: DataFrame) -> DataFrame:
    return files.select(
        lit(run_no).alias("run_no"), lit(source).alias("source"), "file_path"
    )


def prepare_loaded_files_write(
    warehouse: Warehouse, run_no: int, files_by_source: Mapping[str, DataFrame]
) -> Write:
    """Prepare a write recording the files a run will stage, overwriting any earlier attempt for the same sources."""
    entries = union_all(
        build_loaded_file_rows(run_no, source, files)
        for source, files in files_by_source.items()
    )
    return (
        warehouse[LOADED_FILES]
        .current()
        .replacing(
            entries, partitions=[f"{run_no}-{source}" for source in files_by_source]
        )
    )
