"""Read raw JSON records and their source metadata from a directory tree or an archive table.

Records have the columns `file_path`, `line_no` and `body`. Spark reads large files in splits, and the
line offset of a split is unknown at scan time. Lines read from files therefore carry a provisional
`line_no` and a `split_start`, and `resolve_line_numbers` computes actual line numbers where needed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    unix_micros,
)

from playmart.folder import Folder
from playmart.operators.joins import lookup_join
from playmart.scratch import scratch_table

# Spark treats a path containing any of these characters as a glob pattern.
_GLOB_CHARACTERS = set("*?[]{}\\")


@dataclass(frozen=True)
class JsonFolder:
    """A directory of JSON files, read recursively. Each record is a line, or an entire file if `whole_files` is set.

    `file_path` is the full URI of the file.
    """

    spark: SparkSession
    location: str
    whole_files: bool = False
    prefix: str = ""

    def uri(self) -> str:
        """Return the URI prefix shared by all files in this source."""
        return f"{Folder(self.spark, self.location).uri()}/"

    def under(self, prefix: str) -> JsonFolder:
        """Filter the source to paths that start with `prefix`, limiting file listing to the prefix's directory."""
        subfolder = (
            unquote(prefix.removeprefix(self.uri())).rpartition("/")[0]
            if prefix.startswith(self.uri())
            else ""
        )
        folder = Folder(self.spark, self.location)
        is_listable = folder.exists(subfolder) and not _GLOB_CHARACTERS & set(subfolder)
        return replace(
            self,
            location=folder.path(subfolder) if is_listable else self.location,
            prefix=prefix,
        )

    def files(self) -> DataFrame:
        """List file paths without opening the files."""
        return self._scan("binaryFile").select("_metadata.file_path")

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Read records from all files, or only from `files` if given."""
        text_df = (
            self._scan("text")
            if files is None
            else self._scan("text").filter(self._may_be_among(files))
        )
        if self.whole_files:
            records = _as_single_lines(
                text_df.select("_metadata.file_path", col("value").alias("body"))
            )
        else:
            records = with_provisional_line_numbers(with_file_metadata(text_df))
        return _filter_by_files(records, files)

    def _may_be_among(self, files: DataFrame) -> Column:
        """Build a file-pruning predicate from the path range and earliest modification time of `files`."""
        path = col("_metadata.file_path")
        mtime = unix_micros("_metadata.file_modification_time")
        selected = (
            self._scan("binaryFile")
            .select(path, mtime.alias("modified"))
            .join(files, "file_path", "semi")
        )
        min_path, max_path, min_mtime = selected.agg(
            F.min("file_path"), F.max("file_path"), F.min("modified")
        ).first()
        return path.between(min_path, max_path) & (mtime >= min_mtime)

    def _scan(self, file_format: str) -> DataFrame:
        df = self.spark.read.load(
            self.location,
            file_format,
            recursiveFileLookup=True,
            wholetext=self.whole_files,
        )
        return (
            df.filter(col("_metadata.file_path").startswith(self.prefix))
            if self.prefix
            else df
        )


@dataclass(frozen=True)
class JsonArchive:
    """Raw files archived in a table with `file_path`, `body` and, unless each row is a whole file, `line_no`."""

    rows: DataFrame

    def under(self, prefix: str) -> JsonArchive:
        """Filter the source to paths that start with `prefix`. The filter is pushed down to the scan."""
        return JsonArchive(self.rows.filter(col("file_path").startswith(prefix)))

    def files(self) -> DataFrame:
        """List file paths without reading the `body` column."""
        return self.rows.select("file_path").distinct()

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Read records from all files, or only from `files` if given."""
        return _filter_by_files(
            (
                self.rows
                if "line_no" in self.rows.columns
                else _as_single_lines(self.rows)
            ),
            files,
        )


RawSource = JsonFolder | JsonArchive


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan as `body`, with its `file_path` and `split_start`."""
    split_start = col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        "_metadata.file_path", split_start, col("value").alias("body")
    )


def with_provisional_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a `line_no` that is consecutive within each split. Apply this directly after the scan."""
    return lines.withColumn("line_no", monotonically_increasing_id())


def resolve_line_numbers(df: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Replace provisional line numbers in `df`, a subset of `all_lines`, with actual per-file line numbers."""
    if "split_start" not in all_lines.columns:
        return df
    split_key = ["file_path", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        all_lines.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.max("line_no").alias("last_line"))
        .select(*split_key, (cumulative_lines - col("last_line")).alias("shift"))
    )
    resolved_df = df.join(offsets, split_key).withColumn(
        "line_no", col("line_no") + col("shift")
    )
    return resolved_df.drop("split_start", "shift")


def _filter_by_files(records: DataFrame, files: DataFrame | None) -> DataFrame:
    if files is None:
        return records
    return lookup_join(
        records, scratch_table(files.select("file_path")), ["file_path"], "semi"
    )


def _as_single_lines(files: DataFrame) -> DataFrame:
    return files.select("file_path", lit(1).cast("bigint").alias("line_no"), "body")
