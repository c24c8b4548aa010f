"""Load and reload the activity log at file or folder granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from playmart.operators.frames import literal_rows
from playmart.operators.joins import lookup_join
from playmart.schema import LOAD_ERRORS, STAGING_EVENTS
from playmart.sources.formats import LOG_FORMAT, RecordFormat
from playmart.sources.raw import RawSource
from playmart.sources.records import ParsedRecords
from playmart.warehouse import Batch, Warehouse, commit_in_order


def load_clean_files(warehouse: Warehouse, logs: RawSource) -> DataFrame:
    """Stage each file on an all-or-nothing basis and return its load status.

    A single invalid line rejects the whole file, so it can be fixed and resubmitted without
    creating duplicates. Other files are not affected.
    """
    events = warehouse[STAGING_EVENTS]
    errors = warehouse[LOAD_ERRORS]
    with ParsedRecords(logs.records(), LOG_FORMAT) as parsed:
        errors.append(parsed.bad())
        aborted_files = (
            errors.read_last_added()
            .groupBy("file_path")
            .agg(F.min("line_no").alias("first_bad_line"))
        )
        events.append(
            lookup_join(
                parsed.good("file_path"),
                aborted_files.select("file_path"),
                ["file_path"],
                "anti",
            )
        )
    row_counts = rows_per_file(logs.files(), events.current().added(), "rows_loaded")
    status = (
        when(isnull("first_bad_line"), "loaded").otherwise("aborted").alias("status")
    )
    return row_counts.join(aborted_files, "file_path", "left").select(
        "file_path", status, "first_bad_line", "rows_loaded"
    )


def reload_prefix(
    warehouse: Warehouse,
    logs: RawSource,
    prefix: str,
    log_format: RecordFormat = LOG_FORMAT,
    batch: Batch | None = None,
) -> None:
    """Replace the rows staged from files under `prefix` with the current contents of those files.

    Only those files are read, and only the affected partitions are rewritten. The reload is idempotent,
    so it also repairs an interrupted load. The star schema is not updated; if it already contains
    data from these files, use `restatement.restate`.
    """
    events = warehouse[STAGING_EVENTS].current()
    errors = warehouse[LOAD_ERRORS].current()
    matches_prefix = col("file_path").startswith(prefix)
    is_stale_error = matches_prefix & (col("source") == log_format.source)
    prefix_partition = literal_rows(
        warehouse.spark, [(prefix,)], "file_path string"
    ).selectExpr(STAGING_EVENTS.partition_by)
    months = list(filter(None, prefix_partition.first())) or events.partitions_holding(
        lambda df: df.filter(matches_prefix)
    )
    error_partitions = errors.partitions_holding(lambda df: df.filter(is_stale_error))
    with ParsedRecords(logs.under(prefix).records(), log_format) as parsed:
        valid_rows = (
            events.read(months)
            .filter(~matches_prefix)
            .unionByName(parsed.good("file_path"), allowMissingColumns=True)
        )
        error_rows = (
            errors.read(error_partitions)
            .filter(~is_stale_error)
            .unionByName(parsed.bad())
        )
        commit_in_order(
            errors.replacing(error_rows, partitions=error_partitions),
            events.replacing(valid_rows, batch, months),
        )


def rows_per_file(
    files: DataFrame, staged_rows: DataFrame, count_column: str
) -> DataFrame:
    """Add `count_column` to `files` with the number of staged rows per file, or 0 if there are none."""
    counts = staged_rows.groupBy("file_path").agg(count("*").alias(count_column))
    return files.join(counts, "file_path", "left").fillna({count_column: 0})
