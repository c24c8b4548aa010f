"""Run pipeline stages sequentially with checkpoints, so an interrupted job resumes after the last completed stage.

Each stage writes its output to a new path and only then commits its `StageRecord` as `<stage>.json`. Nothing
is overwritten, and partial output from a killed stage is never read.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.folder import Folder
from playmart.scratch import scratch_scope
from playmart.sources.dataset import table_path

log = logging.getLogger(__name__)

# Takes a SparkSession, the documents output by the previous stage, and the input data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageRecord:
    """The input path, output path, output row count and duration of a completed stage."""

    source: str
    result: str
    rows: int
    seconds: float


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named stages on the `documents` table in `data_dir`, writing each result as Parquet under `output_dir`.

    Stages already recorded there are skipped, so the input tables must not change between attempts. Raises
    `ValueError` if a record has a different source, e.g. after changing `data_dir` or reordering the stages.
    """
    folder = Folder(spark, output_dir)
    source_path = table_path(data_dir, "documents")
    for name, stage in stages:
        record_file = f"{name}.json"
        if not folder.exists(record_file):
            new_record = _run_stage(
                spark,
                stage,
                data_dir,
                source_path,
                folder.path(folder.new_name(f"{name}-")),
            )
            folder.publish_text(record_file, json.dumps(asdict(new_record), indent=1))
        record = StageRecord(**json.loads(folder.read_text(record_file)))
        if record.source != source_path:
            raise ValueError(
                f"{name} in {output_dir} was made from {record.source}, not {source_path}; name a new folder"
            )
        log.info(
            "%s: %d rows in %.1f s, at %s",
            name,
            record.rows,
            record.seconds,
            record.result,
        )
        source_path = record.result
    return spark.read.parquet(source_path)


def _run_stage(
    spark: SparkSession, stage: Stage, data_dir: str, source_path: str, result_path: str
) -> StageRecord:
    start_time = time.perf_counter()
    with scratch_scope(spark):
        stage(spark, spark.read.parquet(source_path), data_dir).write.parquet(
            result_path
        )
    return StageRecord(
        source_path,
        result_path,
        spark.read.parquet(result_path).count(),
        time.perf_counter() - start_time,
    )
