"""File sources for the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playmart.schema import STAGING_EVENTS
from playmart.scratch import scratch_path
from playmart.sources.dataset import read_table, table_path
from playmart.sources.raw import with_file_metadata

# A replayed micro-batch is split into one file per core, subject to this approximate minimum row count.
_MIN_ROWS_PER_FILE = 25_000


def arriving_log_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from JSON files in `folder` and its subdirectories."""
    return with_file_metadata(
        _create_stream_reader(spark, files_per_batch).text(folder)
    )


def arriving_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream staged events from Parquet files in `folder` and its subdirectories."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(STAGING_EVENTS.ddl)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Stream all rows of a stored table in about `num_batches` micro-batches to backfill a job.

    File streams consume whole files. A table with enough files is read in place; otherwise its rows
    are first copied unchanged into more files in the shared scratch directory.
    """
    df = read_table(spark, data_dir, table_name).select(*columns)
    path = table_path(data_dir, table_name)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = scratch_path(spark, "replay")
        rows_per_batch = max(df.count(), 1) / num_batches
        files_per_batch = min(
            math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return (
        _create_stream_reader(spark, max(round(num_files / num_batches), 1))
        .schema(df.schema)
        .parquet(path)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge because by default Spark ignores new files whose modification time is over a week old.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
