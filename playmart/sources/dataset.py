"""Readers for a directory of Parquet tables, the input to every built-in query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schema
from playmart.warehouse import TableSpec, Warehouse, commit_in_order

SCHEMAS = {
    "log_lines": "file_path string, line_no bigint, body string",
    "song_files": "file_path string, body string",
    "staging_events": schema.STAGING_EVENTS.ddl,
    "staging_songs": schema.STAGING_SONGS.ddl,
    "past_songplays": schema.SONGPLAYS.ddl,
    "past_users": schema.USERS.ddl,
    "past_songs": schema.SONGS.ddl,
    "past_artists": schema.ARTISTS.ddl,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_working_copy(
    spark: SparkSession, data_dir: str, **specs: TableSpec
) -> Warehouse:
    """Copy tables into a scratch warehouse that jobs can modify. `specs` maps source names to target tables."""
    warehouse = Warehouse.scratch(spark)
    writes = [
        warehouse[spec].appending(read_table(spark, data_dir, name))
        for name, spec in specs.items()
    ]
    commit_in_order(*(write.in_given_order() for write in writes))
    return warehouse
