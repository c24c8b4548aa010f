"""Shared test helpers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise, takewhile
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import literal_rows
from playmart.schema import SONGPLAYS
from playmart.sources.dataset import SCHEMAS, table_path
from playmart.warehouse import Audit, Table, TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised to simulate a process crash."""


def make_failing_audit(table_name: str, after: int = 0) -> Audit:
    """Create an audit that allows `after` writes to the table and then raises `Stopped`."""
    allowed_writes = []

    def audit(name: str, _: DataFrame) -> None:
        if name == table_name:
            if len(allowed_writes) == after:
                raise Stopped(table_name)
            allowed_writes.append(name)

    return audit


def make_table_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Missing columns default to null."""
    return literal_rows(
        spark, [tuple(row.get(name) for name in spec.columns) for row in rows], spec.ddl
    )


def write_parquet(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write a single Parquet file with an input table's schema. Missing columns default to null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
        ),
        path,
    )


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `output_dir` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_parquet(
            Path(table_path(str(output_dir), table_name)),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write text files under `output_dir` and return its path."""
    for relative_path, text in files.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_text(text, encoding="utf-8")
    return str(output_dir)


def restore_raw_files(data_dir: str, output_dir: Path) -> tuple[str, str]:
    """Restore the archived raw files under `output_dir` and return the log and song directory paths."""
    sql = """
        SELECT file_path, string_agg(body || chr(10), '' ORDER BY line_no) FROM log_lines GROUP BY file_path
        UNION ALL SELECT file_path, body FROM song_files
    """
    write_files(output_dir, dict(sorted_rows(run_sql(data_dir, sql))))
    return str(output_dir / "logs"), str(output_dir / "songs")


def count_rows_scanned(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows read by its first file scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query and write in the block. The yielded list is populated on exit."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            executions.reverse()
        )

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in list_executions()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id, list_executions()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows read from files across its jobs."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write records across its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write bytes across its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def sorted_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as a sorted list of tuples, nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


def assert_fact_rows_match(actual_df: DataFrame, expected_without_ids) -> None:
    """Assert that fact rows match. Surrogate keys only need to be unique and non-negative."""
    actual = actual_df.toArrow()
    ids = actual["songplay_id"].to_pylist()
    assert actual.column_names == list(SONGPLAYS.columns), actual.column_names
    assert (
        len(set(ids)) == len(ids) > 0 and min(ids) >= 0
    ), "ids are missing, repeated or negative"
    assert_same_rows(actual.drop_columns("songplay_id"), expected_without_ids)


def assert_files_range_sorted(table: Table) -> None:
    """Assert that a table has multiple sorted files whose sort key ranges overlap at most at their endpoints."""
    files = [
        ds.dataset(urlparse(uri).path, format=table.spec.file_format)
        for uri in table.read().inputFiles()
    ]
    sort_columns = [file.to_table()[table.spec.sort_by] for file in files]
    keys_per_file = [
        values for column in sort_columns if (values := column.drop_null().to_pylist())
    ]
    keys_per_file.sort(key=lambda keys: (keys[0], keys[-1]))
    assert len(keys_per_file) > 1 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(keys_per_file)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted
