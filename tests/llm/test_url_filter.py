"""Tests for URL filtering rules and the underlying Bloom filter cascade. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, count_if, lit

from playmart.llm import queries
from playmart.llm.bloom_cascade import BloomCascade
from playmart.llm.url_filter import classify_urls
from playmart.operators.frames import literal_rows
from tests.llm.support import assert_matches_corpus_sql, get_physical_plan
from tests.support import assert_same_rows

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_RULES = [
    ("A.ORG", None, "block"),
    ("org", "/xy", "allow"),
    ("b.org", "/", "block"),
    ("both.io", "/", "allow"),
    ("both.io", "/", "block"),
    ("ne", "t/", "block"),
    (None, "/", "block"),
    ("io", "/", None),
]
URL_VERDICT_CASES = [
    ("https://shop.com/a?b=/en/", "shop.com", "/a", "com/", "allow"),
    (
        "http://Blog.EXAMPLE.com/en/1#top",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.b.c.www.example.com/en/",
        "a.b.c.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    (
        "ftp://É.net/fr/\nhttp://x.com/",
        "É.net",
        "/fr/\nhttp://x.com/",
        "net/fr/",
        "block",
    ),
    ("http://x.net/fr", "x.net", "/fr", None, "allow"),
    (
        "http://" + "a." * 20_000 + "net/es/",
        "a." * 20_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("http://a.org", "a.org", "", "a.org", "block"),
    ("http://b.org/xyz", "b.org", "/xyz", "b.org/", "block"),
    ("http://both.io/", "both.io", "/", "both.io/", "block"),
    ("http://other.io/", "other.io", "/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, rows):
    conflicting_columns = {
        name: lit(1) for name in ("host", "path", "best", "key", "verdict")
    }
    return literal_rows(spark, rows, "page_id bigint, url string").withColumns(
        conflicting_columns
    )


def test_cascade_is_exact_over_universe_despite_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 40 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df)
    predicates = cascade.levels[0].passes(col("key")), cascade.contains(col("key"))
    first_level_errors, cascade_errors = universe_df.agg(
        *(count_if(predicate != is_member) for predicate in predicates)
    ).first()
    assert (
        len(cascade.levels) >= 3
        and 0 < first_level_errors < 3_000
        and cascade_errors == 0
    )


@pytest.mark.parametrize("rules_per_pass", [100, 5])
def test_handles_edge_case_urls_and_rules(spark, rules_per_pass):
    cases_with_ids = [
        *enumerate(URL_VERDICT_CASES),
        (1, URL_VERDICT_CASES[1]),
        (None, URL_VERDICT_CASES[1]),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids]
    )
    rules_df = literal_rows(spark, queries.URL_RULES + EDGE_CASE_RULES, RULE_SCHEMA)
    verdicts_df = classify_urls(pages_df, rules_df, rules_per_pass=rules_per_pass)
    assert_same_rows(
        verdicts_df, [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.com/")])
    rules_df = literal_rows(spark, queries.URL_RULES[:1], RULE_SCHEMA)
    assert_same_rows(
        classify_urls(pages_df, rules_df.limit(0), default="block"),
        [(1, "a.com", "/", None, "block")],
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()


def test_classifies_all_pages_without_join_shuffle_or_python_udf(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_corpus_sql(verdicts_df, data_dir, "url_verdicts")
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python")
        if operator in get_physical_plan(verdicts_df)
    ]
