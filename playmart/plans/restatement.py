"""Restate a corrected log folder in staging and propagate the changes to users, time and the fact table.

Deletes and inserts are derived from the staging snapshots before and after the rewrite. Both remain
readable, so an interrupted restatement can resume without its source files. In each table, only the
partitions containing deleted rows are rewritten, and retained rows keep their ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct

from playmart.operators.frames import union_all
from playmart.operators.joins import JoinType, lookup_join
from playmart.plans import runs, steps
from playmart.plans.log_files import reload_prefix
from playmart.schema import REJECTED_ROWS, SONGPLAYS, STAGING_EVENTS, TIME, USERS
from playmart.scratch import scratch_table
from playmart.session import side_by_side
from playmart.sources.formats import LOG_FORMAT, RecordFormat
from playmart.sources.raw import RawSource
from playmart.star import dimensions
from playmart.warehouse import Batch, Snapshot, Table, Warehouse, Write, commit_in_order

RESTATED_TABLES = (STAGING_EVENTS, USERS, TIME, SONGPLAYS)


def restate(
    warehouse: Warehouse,
    logs: RawSource,
    prefix: str,
    log_format: RecordFormat = LOG_FORMAT,
) -> DataFrame:
    """Sync the warehouse with the current contents of the files under `prefix`. No other raw files are read.

    Return the before, after, removed and added row counts for each table in `RESTATED_TABLES`.
    """
    initial_snapshots = [warehouse[spec].current() for spec in RESTATED_TABLES]
    batch = runs.begin_run(warehouse, runs.RESTATEMENT)
    if warehouse[STAGING_EVENTS].holds(batch):
        _propagate_to_star(warehouse, batch, log_format.source)
        batch = runs.begin_run(warehouse, runs.RESTATEMENT)
    reload_prefix(warehouse, logs, prefix, log_format, batch)
    _propagate_to_star(warehouse, batch, log_format.source)
    return union_all(
        _diff_versions(snapshot, snapshot.table.current())
        for snapshot in initial_snapshots
    )


def _propagate_to_star(warehouse: Warehouse, batch: Batch, source: str) -> None:
    staging_snapshot = warehouse[STAGING_EVENTS].written_by(batch.writer)
    manifest = warehouse[runs.LOADED_FILES]
    manifest_snapshot = (
        manifest.written_by(batch.writer).previous()
        if manifest.holds(batch)
        else manifest.current()
    )
    old_files, new_files = (
        df.select("file_path").distinct()
        for df in (staging_snapshot.removed(), staging_snapshot.added())
    )
    loaded_files = runs.loaded_files(warehouse, source, manifest_snapshot.read())
    old_events = lookup_join(
        staging_snapshot.removed(), loaded_files, ["file_path"], "semi"
    )
    new_events = staging_snapshot.added()
    old_step, new_step = (
        steps.build_songplays_step(events, warehouse)
        for events in (old_events, new_events)
    )

    def prepare_dimension_write(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> Write:
        stale_rows = transform(old_events).subtract(transform(staging_snapshot.read()))
        return _prepare_row_replacement(
            table,
            batch,
            stale_rows,
            lambda _: transform(new_events).subtract(table.read()),
        )

    def prepare_manifest_write() -> Write:
        new_entries = runs.build_loaded_file_rows(
            runs.last_completed_load(warehouse),
            source,
            new_files.subtract(loaded_files),
        )
        return _prepare_row_replacement(
            manifest, batch, old_files.subtract(new_files), lambda _: new_entries
        )

    write_builders = [
        lambda: prepare_dimension_write(warehouse[USERS], dimensions.users),
        lambda: prepare_dimension_write(warehouse[TIME], dimensions.time),
        lambda: _prepare_multiset_update(
            warehouse[REJECTED_ROWS], batch, old_step.set_aside, new_step.set_aside
        ),
        prepare_manifest_write,
        lambda: _prepare_multiset_update(
            warehouse[SONGPLAYS], batch, old_step.rows, new_step.rows
        ),
    ]
    with side_by_side(
        warehouse.spark, lambda build_write: build_write(), write_builders
    ) as writes:
        commit_in_order(*writes)


def _prepare_multiset_update(
    table: Table, batch: Batch, old_df: DataFrame, new_df: DataFrame
) -> Write:
    """Prepare a write that applies the difference between `old_df` and `new_df`, respecting duplicate counts."""
    deletes = scratch_table(old_df.exceptAll(new_df))
    return _prepare_row_replacement(
        table,
        batch,
        deletes,
        lambda matched: matched.exceptAll(deletes).union(new_df.exceptAll(old_df)),
    )


def _prepare_row_replacement(
    table: Table,
    batch: Batch,
    deletes: DataFrame,
    build_inserts: Callable[[DataFrame], DataFrame],
) -> Write:
    """Prepare a write that replaces rows matching `deletes` on its columns with `build_inserts(matched_rows)`."""
    row_key = struct(*deletes.columns).alias("_row")
    snapshot = table.current()
    delete_keys = scratch_table(deletes.distinct()).select(row_key)

    def join_delete_keys(df: DataFrame, how: JoinType = "semi") -> DataFrame:
        return lookup_join(df.select("*", row_key), delete_keys, ["_row"], how).drop(
            "_row"
        )

    partitions = (
        [] if delete_keys.isEmpty() else snapshot.partitions_holding(join_delete_keys)
    )
    affected_df = snapshot.read(partitions)
    inserts = build_inserts(join_delete_keys(affected_df).select(*deletes.columns))
    return snapshot.replacing(
        join_delete_keys(affected_df, "anti").unionByName(
            inserts, allowMissingColumns=True
        ),
        batch,
        partitions,
    )


def _diff_versions(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare two snapshots as multisets, ignoring the identity column. Rows in shared files are only counted."""
    table = before.table
    old_folders = set(before.commit.folders)
    new_folders = set(after.commit.folders)
    compare_columns = [
        name for name in table.spec.columns if name != table.spec.identity
    ]
    signed_dfs = [
        table.read_folders(folders).withColumn("gain", lit(sign))
        for folders, sign in (
            (old_folders - new_folders, -1),
            (new_folders - old_folders, 1),
        )
    ]
    deltas = (
        union_all(signed_dfs)
        .groupBy(*compare_columns)
        .agg(F.sum("gain").alias("gain"))
        .select("gain")
    )
    before_count_df = before.read().agg(count("*").alias("size"))
    delta = col("gain")
    return deltas.unionByName(before_count_df, allowMissingColumns=True).agg(
        lit(table.spec.name).alias("table_name"),
        F.sum("size").alias("rows_before"),
        F.sum(greatest(-delta, lit(0))).alias("rows_removed"),
        F.sum(greatest(delta, lit(0))).alias("rows_added"),
        F.sum(coalesce("size", delta)).alias("rows_after"),
    )
