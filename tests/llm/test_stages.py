import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from playmart.llm.stages import run_stages
from playmart.scratch import scratch_table
from tests.llm.support import read_table_rows
from tests.support import assert_same_rows


def keep_long(spark, docs, data_dir):
    return docs.filter("length(text) > 500")


def list_ids(spark, docs, data_dir):
    return docs.select("doc_id")


def fail_while_writing(spark, docs, data_dir):
    return docs.select(raise_error(lit("stopped")).cast("bigint").alias("doc_id"))


def test_failed_job_resumes_after_last_completed_stage(spark, tiny_dir, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark,
            [("long", keep_long), ("ids", fail_while_writing)],
            tiny_dir,
            str(tmp_path),
        )
    result_df = run_stages(
        spark,
        [("long", fail_while_writing), ("ids", list_ids)],
        tiny_dir,
        str(tmp_path),
    )

    expected = [
        (doc_id,)
        for doc_id, text in read_table_rows(tiny_dir, "documents", "doc_id", "text")
        if len(text) > 500
    ]
    assert_same_rows(result_df, expected)
    assert json.loads((tmp_path / "ids.json").read_text())["rows"] == len(expected)


def test_rejects_checkpoints_from_different_inputs(spark, tiny_dir, data_dir, tmp_path):
    run_stages(spark, [("ids", list_ids)], tiny_dir, str(tmp_path))
    for stages, input_dir in [
        ([("ids", list_ids)], data_dir),
        ([("long", keep_long), ("ids", list_ids)], tiny_dir),
    ]:
        with pytest.raises(ValueError, match="name a new folder"):
            run_stages(spark, stages, input_dir, str(tmp_path))


def test_allows_empty_stage_output_and_cleans_up_scratch_tables(
    spark, tiny_dir, tmp_path
):
    scratch_files = []

    def drop_all_rows(spark, docs, data_dir):
        scratch_df = scratch_table(docs)
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in scratch_df.inputFiles()
        )
        return scratch_df.filter("length(text) < 0")

    assert (
        run_stages(
            spark, [("none", drop_all_rows), ("ids", list_ids)], tiny_dir, str(tmp_path)
        ).collect()
        == []
    )
    assert scratch_files and not any(path.exists() for path in scratch_files)
