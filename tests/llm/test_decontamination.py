import random
import re

import pytest

from playmart.llm import decontamination, queries
from playmart.llm.decontamination import build_contamination_report, drop_contaminated
from playmart.operators.frames import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, plans_run, settings


def generate_small_vocab_text(seed, num_words):
    """Generate text from a three-word vocabulary, so that duplicate n-grams and tied minimum hashes are common."""
    return " ".join(random.Random(seed).choices(["la", "Li", "lö"], k=num_words))


QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, " ".join(QUESTION.split()[5:17])),
    (None, generate_text(2, 10)),
    (11, "Éa"),
    (12, "ha " * 12),
    (13, None),
    (14, "?!"),
    *(
        (20 + length, generate_small_vocab_text(length, length))
        for length in (4, 5, 7, 9, 10, 14)
    ),
]
DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, QUESTION.upper().replace(" ", "_,\n")),
    (20, QUESTION.upper().replace(" ", "_,\n")),
    (20, "another text with that id"),
    (21, " ".join(QUESTION.split()[:9])),
    (22, generate_text(3, 60_000) + " " + " ".join(QUESTION.split()[-10:])),
    (23, "ÉA éa " + "ha " * 40 + generate_text(2, 10)),
    (None, QUESTION),
    (None, "clean and without an id"),
    *((30 + seed, generate_small_vocab_text(100 + seed, 300)) for seed in range(20)),
]


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        literal_rows(spark, items, "item_id bigint, text string")
    )


def compute_expected_report(documents, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(item_words) - 9, 1)):
            item_ids_by_ngram.setdefault(item_words[start : start + 10], set()).add(
                item_id
            )
    for doc_id, doc_words in ((doc_id, tokenize(text)) for doc_id, text in documents):
        candidate_spans = [
            (start, start + width)
            for width in set(map(len, item_ids_by_ngram))
            for start in range(len(doc_words) - width + 1)
        ]
        matched_spans = [
            (start, stop)
            for start, stop in candidate_spans
            if doc_words[start:stop] in item_ids_by_ngram
        ]
        matched_ids = {
            item_id
            for start, stop in matched_spans
            for item_id in item_ids_by_ngram[doc_words[start:stop]]
        }
        yield doc_id, len(doc_words), len(
            {pos for span in matched_spans for pos in range(*span)}
        ), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_limit", [10**7, -1])
def test_finds_all_matches_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit)}
    ):
        report_df = build_contamination_report(
            make_documents_df(spark, DOCUMENTS),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
        assert_same_rows(report_df, compute_expected_report(DOCUMENTS, BENCHMARK_ITEMS))


def test_drops_only_contaminated_rows_without_python_udfs_or_cross_joins(spark):
    documents_df = make_documents_df(spark, DOCUMENTS)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS[:4])
    clean_rows = [
        row
        for row, report in zip(
            DOCUMENTS,
            compute_expected_report(DOCUMENTS, BENCHMARK_ITEMS[:4]),
            strict=True,
        )
        if not report[2]
    ]
    with plans_run(spark) as plans:
        assert_same_rows(
            drop_contaminated(documents_df, benchmark_df),
            make_documents_df(spark, clean_rows),
        )
    assert not [
        operator
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
        for plan in plans
        if operator in plan
    ]


def test_handles_empty_input(spark):
    documents_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS[:1])
    assert_same_rows(
        build_contamination_report(documents_df, benchmark_df.limit(0)), [(1, 2, 0, [])]
    )
    assert build_contamination_report(documents_df.limit(0), benchmark_df).isEmpty()


def test_matches_reference_sql_and_scans_corpus_once(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}), plans_run(
        spark
    ) as plans:
        report_df = queries.benchmark_contamination(spark, tiny_dir)
        assert_matches_corpus_sql(report_df, tiny_dir, "benchmark_contamination")
    assert sum("documents.parquet" in plan for plan in plans) == 1
    assert not report_df.filter("contaminated").isEmpty()
