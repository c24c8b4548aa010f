"""Allow or block pages using rules on the URL host and path.

Each URL yields a few candidate keys: every parent domain of its host, combined with every path prefix
whose length matches that of some rule's path. Bloom cascades built over the keys of the whole corpus
give an exact membership test for rules, so pages are classified map-side, without a join or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    left,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from playmart.llm.bloom_cascade import MAX_KEYS, BloomCascade
from playmart.llm.corpus import ascii_lower
from playmart.scratch import materialize_with_metrics, scratch_table

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = MAX_KEYS // 2,
) -> DataFrame:
    """Return the `host`, `path`, best matching `rule` and `verdict` for each row of `pages` (`page_id`, `url`).

    A row of `rules` (`host`, `path`, `verdict`) matches its host and all subdomains, case-insensitively,
    if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the
    longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Duplicate pages are each classified. A rule
    without a path matches every path; one without a host or verdict is ignored; one listed under both
    verdicts blocks. Rule sets larger than `rules_per_pass` are applied in multiple passes over the pages.
    """
    valid_rules, rule_stats = materialize_with_metrics(
        scratch_table,
        _deduplicate_valid_rules(rules),
        rules=count("*"),
        labels=coalesce(F.max(size(split("host", r"\."))), lit(1)),
        path_lengths=concat_ws(",", collect_set(F.length("path").cast("string"))),
    )
    candidate_keys = _candidate_rule_keys(
        rule_stats["labels"],
        [int(length) for length in rule_stats["path_lengths"].split(",") if length],
    )

    url = coalesce("url", lit(""))
    classified = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
        lit(None).alias("best"),
    )
    corpus_keys = classified.select(explode(candidate_keys).alias("key"))
    num_passes = max(math.ceil(rule_stats["rules"] / rules_per_pass), 1)
    for pass_index in range(num_passes):
        rule_batch = valid_rules.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        pass_input = scratch_table(classified) if pass_index else classified
        classified = pass_input.withColumn(
            "best",
            greatest(
                "best", _best_matching_rule(candidate_keys, rule_batch, corpus_keys)
            ),
        )

    verdict = (
        when(col("best.blocks"), BLOCK)
        .when(~col("best.blocks"), ALLOW)
        .otherwise(default)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        col("best.rule").alias("rule"),
        verdict.alias("verdict"),
    )


def _deduplicate_valid_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that no URL could match and deduplicate the rest, so that `key` (host + path) is unambiguous."""
    with_verdict = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    normalized = with_verdict.withColumns(
        {"host": ascii_lower("host"), "path": coalesce("path", lit(""))}
    )
    valid_rules = normalized.filter(
        "host NOT LIKE '%/%' AND left(path, 1) IN ('', '/')"
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    return deduplicated.withColumn("key", concat("host", "path"))


def _candidate_rule_keys(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Return all rule keys that would match a page's `host` and `path`, limited to `max_labels` and `path_lengths`."""

    def build_domain_keys(num_labels: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -num_labels)
        prefix_lengths = F.filter(
            lit(list(path_lengths)).cast("array<int>"),
            lambda length: length <= F.length("path"),
        )
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    num_labels = least(size(split("host", r"\.")), lit(max_labels))
    return flatten(transform(sequence(lit(1), num_labels), build_domain_keys))


def _best_matching_rule(
    candidate_keys: Column, rules: DataFrame, corpus_keys: DataFrame
) -> Column:
    """Return the best rule among `candidate_keys` as a struct that sorts by precedence, or null if none matches."""
    rule_filter = BloomCascade.build(rules, corpus_keys)
    block_filter = BloomCascade.build(rules.filter("blocks"), rules)

    def to_match_struct(key: Column) -> Column:
        precedence = F.length(key).alias("length"), F.length(
            substring_index(key, "/", 1)
        ).alias("host_length")
        return struct(
            *precedence, key.alias("rule"), block_filter.contains(key).alias("blocks")
        )

    return array_max(
        transform(
            F.filter(candidate_keys, lambda key: rule_filter.contains(key)),
            to_match_struct,
        )
    )
