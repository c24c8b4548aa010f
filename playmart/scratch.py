"""Intermediate results, stored in a directory shared by all executors so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Thread-local Spark property that holds the directory of the innermost `scratch_scope`.
_SCOPE_PROPERTY = "playmart.scratch.scope"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory if none is set.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playmart-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a dedicated directory that is deleted on exit, even after an error.

    DataFrames derived from these tables must be written or shown inside the block. Other threads are
    unaffected, except those the block starts through `side_by_side`.
    """
    sc = spark.sparkContext
    shared_dir = Folder(spark, shared_folder(spark))
    scope_name = shared_dir.new_name("scope-")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, shared_dir.path(scope_name))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        shared_dir.remove_if_own(scope_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to the shared directory as Parquet with the given writer `options`, and read them back.

    This is more expensive than `materialize`, but enables column pruning and gives the optimizer accurate
    size statistics, whereas a checkpoint inherits the inflated estimate of its upstream joins. The files are
    deleted when the enclosing `scratch_scope` exits. Outside a scope, they are not cleaned up.
    """
    spark = rows.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or shared_folder(
        spark
    )
    path = f"{scratch_dir}/rows-{uuid.uuid4().hex}"
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    materialize_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Store `rows` with `materialize` or `scratch_table`, and collect named aggregate metrics in the same pass."""
    observation = Observation()
    stored_df = materialize_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored_df, observation.get
