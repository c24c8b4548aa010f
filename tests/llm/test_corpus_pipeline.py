"""Pipeline tests using the corpus plus synthetic duplicates, benchmark excerpts and spam."""

import pytest

import corpus_pipeline
from playmart.operators.frames import literal_rows
from playmart.scratch import scratch_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_corpus_df(spark, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    return with_clashing_columns(literal_rows(spark, rows, DOCUMENT_SCHEMA))


def test_each_stage_removes_expected_content(spark, data_dir, codec):
    input_texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    result = corpus_pipeline.run(spark, data_dir).toArrow()
    decoded = codec.decode_batch(result["token_ids"].combine_chunks())
    output_texts = dict(
        zip(result["doc_id"].to_pylist(), decoded.to_pylist(), strict=True)
    )
    assert all(result["round_trips"].to_pylist()) and 0.7 * len(input_texts) < len(
        output_texts
    ) < 0.9 * len(input_texts)

    unchanged_texts = [
        text
        for doc_id, text in sorted(input_texts.items())
        if output_texts.get(doc_id) == text.encode()
    ]
    first, second, third, fourth, *_ = (
        text for text in unchanged_texts if len(text) > 2_000
    )
    spam = "BUY!! NOW!! " * 90
    near_duplicate = first.replace(" ", "  ", 1)
    question = read_table_rows(data_dir, "benchmark", "text")[0][0]
    synthetic_texts = [
        first,
        spam,
        near_duplicate,
        f"{second}~{first[:400]}",
        f"{third} {question}",
        fourth,
    ]
    documents_df, ids_by_stage = make_corpus_df(spark, enumerate(synthetic_texts)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, documents_df = documents_df.dtypes, scratch_table(
            stage(spark, documents_df, data_dir)
        )
        assert documents_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert ids_by_stage == [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 3, 4, 5], [0, 3, 5]]
    expected_texts = [first, f"{second}~", fourth]
    assert [(row.text, row.n_chars) for row in sorted(documents_df.collect())] == [
        (text, len(text)) for text in expected_texts
    ]


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tiny_dir, stage):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 80)),
        (20, generate_text(2, 80)),
        (20, generate_text(2, 80)),
    ]
    assert {
        row.doc_id
        for row in stage(
            spark, make_corpus_df(spark, edge_case_rows), tiny_dir
        ).collect()
    } <= dict(edge_case_rows).keys()
    assert stage(spark, make_corpus_df(spark, []), tiny_dir).collect() == []
