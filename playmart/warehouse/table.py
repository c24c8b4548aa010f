"""Versioned table reads and atomic writes."""

from __future__ import annotations

import hashlib
import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructType

from playmart.folder import Folder
from playmart.operators.partitioning import (
    fits_single_task,
    sort_across_partitions,
    sort_by_time,
)
from playmart.session import side_by_side
from playmart.warehouse.commits import Batch, Commit, Commits
from playmart.warehouse.spec import TableSpec

log = logging.getLogger(__name__)

# Pre-commit hook that receives the table name and the staged rows. Raising an exception aborts the write.
Audit = Callable[[str, DataFrame], None]

_WRITE_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Write options for sorted tables. Small Parquet pages improve page skipping; ORC's defaults are slow.
_SORTED_FILE_OPTIONS = {
    "parquet": {"parquet.page.row.count.limit": 1_000},
    "orc": {"compression": "snappy", "orc.dictionary.implementation": "hash"},
}
_PARTITION_COLUMN = "part"
# Registered global temp views. Tracked here because querying Spark's catalog would start its metastore in every job.
_shared_views: set[str] = set()


class MissingRequiredValue(ValueError):
    """Raised when a write contains nulls in required columns."""

    def __init__(self, table: str, rows_offered: int, violations: dict[str, int]):
        details = ", ".join(
            f"{column} is null in {count}" for column, count in violations.items()
        )
        super().__init__(f"refused {rows_offered} rows for {table}: {details}")
        self.rows_offered = rows_offered
        self.violations = violations


class ConcurrentChange(RuntimeError):
    """Raised when a write could overwrite a concurrent commit or duplicate its identity values."""


class Table:
    """A versioned table. A table that does not exist reads as empty and is created on the first write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        audit: Audit | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.audit = audit
        self.folder = Folder(spark, location)
        self.commits = Commits(self.folder)

    def exists(self) -> bool:
        return self.commits.latest().operation != "drop"

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        latest = self.commits.latest()
        if latest.operation == "drop":
            self.publish(
                Commit("create", asdict(self.spec), dropped_at=latest.dropped_at),
                after=latest,
            )

    def drop(self) -> None:
        """Drop the table if it exists. Its data files stay in storage; see `purge`."""
        latest = self.commits.latest()
        if latest.operation != "drop":
            self.publish(Commit("drop", dropped_at=latest.version + 1), after=latest)

    def publish(self, commit: Commit, after: Commit) -> Commit:
        """Commit the next version and refresh the table's `shared_view` if it is registered."""
        published = self.commits.publish(commit, after)
        if self._view_name() in _shared_views:
            self.shared_view()
        return published

    def shared_view(self) -> str:
        """Register a global temp view that is refreshed on every commit in this application, and return its name."""
        self.read().createOrReplaceGlobalTempView(self._view_name())
        _shared_views.add(self._view_name())
        return f"global_temp.{self._view_name()}"

    def last_batch(self, writer: str, default: int = 0) -> int:
        """Return the highest batch number committed by `writer`."""
        return self.commits.latest().last_batches.get(writer, default)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        return (
            batch is not None
            and self.last_batch(batch.writer, default=-1) >= batch.number
        )

    def current(self) -> Snapshot:
        """Return the latest snapshot, for reading or as the base of a rewrite."""
        return Snapshot(self, self.commits.latest())

    def written_by(self, writer: str) -> Snapshot:
        """Return the snapshot created by the writer's latest batch."""
        return Snapshot(
            self, self.commits.read(self.commits.latest().last_versions[writer])
        )

    def batches_of(self, writer: str) -> dict[int, Snapshot]:
        """Return the snapshots created by `writer`, keyed by batch number. Other writers' commits are skipped."""
        snapshots, commit = {}, self.commits.latest()
        while writer in commit.last_versions:
            snapshot = Snapshot(self, self.commits.read(commit.last_versions[writer]))
            snapshots[commit.last_batches[writer]] = snapshot
            commit = snapshot.previous().commit
        return dict(reversed(snapshots.items()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to `partitions`."""
        return self.read_folders(
            name
            for name in self.commits.latest().folders
            if _matches_partitions(name, partitions)
        )

    def read_last_added(self) -> DataFrame:
        """Read the rows that the latest commit added."""
        return self.read_folders(self.commits.latest().added_folders)

    def read_folders(
        self, folders: Iterable[str], with_origin: bool = False
    ) -> DataFrame:
        """Read the given data folders, optionally including the `origin` columns."""
        reader = self.spark.read.schema(
            self.spec.stored_ddl if with_origin else self.spec.ddl
        )
        return reader.load(
            [self.folder.path(name) for name in folders], self.spec.file_format
        )

    def read_range(self, start: str | int, end: str | int) -> DataFrame:
        """Read the rows whose sort column is in [`start`, `end`). Predicate pushdown skips data outside the range."""
        lower, upper = (
            lit(bound).cast(self.spec.columns[self.spec.sort_by])
            for bound in (start, end)
        )
        return self.read().filter(
            (col(self.spec.sort_by) >= lower) & (col(self.spec.sort_by) < upper)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [
            name
            for (name,) in _add_partition_column(rows, self.spec)
            .select(_PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def fragmented_partitions(self) -> list[str]:
        """Return the partitions that contain files from more than one write."""
        write_counts = Counter(
            map(_parse_partition_value, self.commits.latest().folders)
        )
        return [name for name, count in write_counts.items() if count > 1]

    def appending(self, rows: DataFrame, batch: Batch | None = None) -> Write:
        """Prepare an `append` for `commit_in_order`."""
        return Write(self.current(), rows, batch, emptied=())

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, matching columns by name."""
        commit_in_order(self.appending(rows, batch))

    def purge(self) -> list[str]:
        """Delete unreferenced folders written by this run, and return the paths of those written by other runs.

        A folder is unreferenced when the current version does not list it. Folders from earlier runs
        are left for the storage owner to delete, since other readers may still be using them.
        """
        active_folders = set(self.commits.latest().folders)
        active_parents = {name.rpartition("/")[0] for name in active_folders}
        stored_folders = [
            name
            for root in self.folder.children("data")
            for name in (
                self.folder.children(root) if root in active_parents else [root]
            )
        ]
        unreferenced_folders = [
            name for name in stored_folders if name not in active_folders
        ]
        return [
            self.folder.path(name)
            for name in unreferenced_folders
            if not self.folder.remove_if_own(name)
        ]

    def _view_name(self) -> str:
        return f"table_{hashlib.sha256(self.folder.uri().encode()).hexdigest()[:24]}"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, including its `origin` columns. Every rewrite is based on a snapshot.

    A rewrite is rejected if the table has a newer version, regardless of when the snapshot was read.
    In a table without `partition_by`, each write counts as a partition.
    """

    table: Table
    commit: Commit

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.table.read_folders(
            (
                name
                for name in self.commit.folders
                if _matches_partitions(name, partitions)
            ),
            True,
        )

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(map(_parse_partition_value, self.commit.folders))

    def previous(self) -> Snapshot:
        return Snapshot(self.table, self.table.commits.read(self.commit.version - 1))

    def added(self) -> DataFrame:
        """Read the rows that were written for this version."""
        return self.table.read_folders(self.commit.added_folders, True)

    def removed(self) -> DataFrame:
        """Read the rows of the partitions that this version replaced."""
        return self.table.read_folders(
            sorted(set(self.previous().commit.folders) - set(self.commit.folders)), True
        )

    def partitions_holding(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        """Return the partitions containing rows that pass `filter_fn`, scanning only `partitions` if given.

        `filter_fn` must preserve the input columns.
        """
        df, spec = self.read(partitions), self.table.spec
        write_folder = regexp_extract("_metadata.file_path", "(data/[^/]+)/[^/]+$", 1)
        with_partition_df = (
            _add_partition_column(df, spec)
            if spec.partition_by
            else df.withColumn(_PARTITION_COLUMN, write_folder)
        )
        return [
            name
            for (name,) in filter_fn(with_partition_df)
            .select(_PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def replacing(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> Write:
        """Prepare a `replace` for `commit_in_order`."""
        return Write(
            self, rows, batch, emptied=None if partitions is None else set(partitions)
        )

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Truncate `partitions` (all by default) and insert `rows` in a single commit."""
        commit_in_order(self.replacing(rows, batch, partitions))


class Write:
    """A pending write that inserts `rows` and truncates the partitions in `emptied` (None means all)."""

    def __init__(
        self,
        base_snapshot: Snapshot,
        rows: DataFrame,
        batch: Batch | None,
        emptied: Collection[str] | None,
    ):
        self.table = table = base_snapshot.table
        self.batch = batch
        self._rows = rows
        self._emptied = emptied
        self._based_on = base_snapshot.commit
        self._needs_sorting = table.spec.sort_by is not None
        self._root = table.folder.new_name("data/")
        self._folders: list[str] = []
        self._seen: dict = {}
        self._may_be_visible = False

    def in_given_order(self) -> Write:
        """Skip the sort and its shuffle. Use this for pre-sorted rows or a plain copy."""
        self._needs_sorting = False
        return self

    def timed_like(self, reference_df: DataFrame | None) -> Write:
        """Sort by time using range bounds from a cheaper `reference_df`, if given, to avoid recomputing the input."""
        if reference_df is None:
            return self
        self._rows = sort_by_time(self._rows, self.table.spec.sort_by, reference_df)
        return self.in_given_order()

    def stage(self) -> Write:
        """Write and validate the rows without committing. The write pass also collects validation and commit metrics."""
        table = self.table
        spec = self.table.spec
        observation = Observation()
        start_time = time.perf_counter()
        metric_exprs = [
            F.count("*").alias("_rows"),
            *(count_if(isnull(name)).alias(name) for name in spec.required),
        ]
        if spec.identity:
            metric_exprs.append(F.max(spec.identity).alias("_max_id"))
        if spec.partition_by:
            metric_exprs.append(
                array_join(collect_set(_PARTITION_COLUMN), "/").alias("_parts")
            )
        writer = (
            self._laid_out()
            .observe(observation, *metric_exprs)
            .write.option(_WRITE_SUCCESS_FILE, False)
        )
        if spec.sort_by:
            writer.options(**_SORTED_FILE_OPTIONS[spec.file_format])
        writer.save(
            table.folder.path(self._root),
            spec.file_format,
            partitionBy=_PARTITION_COLUMN if spec.partition_by else None,
        )

        self._seen = metrics = observation.get | {
            "_seconds": time.perf_counter() - start_time
        }
        if violations := {
            name: metrics[name] for name in spec.required if metrics[name]
        }:
            raise MissingRequiredValue(spec.name, metrics["_rows"], violations)
        if metrics["_rows"] and spec.partition_by:
            self._folders = [
                f"{self._root}/{_PARTITION_COLUMN}={value}"
                for value in sorted(metrics["_parts"].split("/"))
            ]
        elif metrics["_rows"]:
            self._folders = [self._root]
        if table.audit:
            table.audit(spec.name, table.read_folders(self._folders))
        return self

    def commit(self) -> None:
        """Commit the staged rows, making them visible to readers."""
        table = self.table
        batch = self.batch
        latest = self.table.commits.latest()
        is_blind_append = self._emptied == () and not table.spec.identity
        if latest.version != self._based_on.version and not is_blind_append:
            raise ConcurrentChange(
                f"another writer changed {table.spec.name} during this write; run it again"
            )
        retained_folders = [
            name
            for name in latest.folders
            if not _matches_partitions(name, self._emptied)
        ]
        new_commit = Commit(
            "append" if retained_folders == latest.folders else "replace",
            asdict(table.spec),
            folders=retained_folders + self._folders,
            added_folders=self._folders,
            added_rows=self._seen["_rows"],
            seconds=self._seen["_seconds"],
            writer=batch.writer if batch else None,
            last_batches=latest.last_batches
            | ({batch.writer: batch.number} if batch else {}),
            last_versions=latest.last_versions
            | ({batch.writer: latest.version + 1} if batch else {}),
            dropped_at=latest.dropped_at,
            max_id=max(
                {latest.max_id, self._seen.get("_max_id")} - {None}, default=None
            ),
        )
        self._may_be_visible = True
        published = table.publish(new_commit, after=latest)
        commit_stats = published.added_rows, published.seconds, published.finished_at
        log.info(
            "%s %s: %d rows in %.1f s, finished at %s",
            published.operation,
            table.spec.name,
            *commit_stats,
        )

    def discard(self) -> None:
        """Delete the staged files unless a commit may reference them."""
        if not self._may_be_visible:
            self.table.folder.remove_if_own(self._root)

    def _laid_out(self) -> DataFrame:
        spec = self.table.spec
        df = self._rows
        optional_columns = {spec.identity, *spec.origin} - {None}
        if missing_columns := sorted(
            set(spec.columns) - {*df.columns, *optional_columns}
        ):
            raise ValueError(
                f"the rows for {spec.name} lack {', '.join(missing_columns)}"
            )
        if missing_optional_columns := optional_columns - set(df.columns):
            df = df.withColumns(dict.fromkeys(missing_optional_columns, lit(None)))
        df = df.to(StructType.fromDDL(spec.stored_ddl))
        if self._needs_sorting and fits_single_task(df):
            df = df.coalesce(1).sortWithinPartitions(spec.sort_by)
        elif self._needs_sorting:
            df = sort_across_partitions(df, [spec.sort_by])
        if spec.identity:
            # Generate IDs in the write task so that a retried task's IDs cannot collide with a completed task's.
            generated_id = monotonically_increasing_id() + max(
                self._based_on.next_id, 0
            )
            df = df.withColumn(spec.identity, coalesce(spec.identity, generated_id))
        return _add_partition_column(df, spec) if spec.partition_by else df


def commit_in_order(*writes: Write) -> None:
    """Stage writes as concurrent Spark jobs and commit them sequentially in the given order.

    Batches that are already committed are skipped. If a write fails, earlier writes stay committed,
    and neither the failed write nor any later one becomes visible.
    """
    pending_writes = [write for write in writes if not write.table.holds(write.batch)]
    if not pending_writes:
        return
    try:
        with side_by_side(
            pending_writes[0].table.spark, Write.stage, pending_writes
        ) as staged_writes:
            for write in staged_writes:
                write.commit()
    finally:
        for write in pending_writes:
            write.discard()


def _add_partition_column(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn(
        _PARTITION_COLUMN, coalesce(expr(spec.partition_by).cast("string"), lit("none"))
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{_PARTITION_COLUMN}=")[2]


def _matches_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or _parse_partition_value(folder) in partitions
