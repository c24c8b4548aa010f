"""Queries that apply each corpus operator to a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from playmart.llm import training_shards
from playmart.llm.bpe import BytePairCodec
from playmart.llm.corpus import is_held_out, read_corpus_table, utf8
from playmart.llm.decontamination import build_contamination_report
from playmart.llm.language_id import LanguageIdentifier
from playmart.llm.language_model import LanguageModel
from playmart.llm.quality import MIN_QUALITY_SCORE, QualityClassifier
from playmart.llm.repeated_passages import find_repeated_passages
from playmart.llm.simhash import find_near_duplicate_groups
from playmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from playmart.llm.vector_search import quantize, top_inner_products
from playmart.operators.frames import literal_rows
from playmart.operators.partitioning import repartition_small_input
from playmart.scratch import scratch_path

# Crawl policy as (host, path, verdict) rules.
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
TRAINING_ORDER_KEY = 42


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(CLASSIFIER_FOLDS)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).judge(documents)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "bits",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    report = build_contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the labels of the 80% training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(CLASSIFIER_FOLDS)
    scored = repartition_small_input(documents).select(
        "doc_id", quality_classifier(spark, data_dir).score("text").alias("score")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the classifier used by `document_quality`."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shared scratch storage as shuffled binary shards and return the sequence index."""
    documents = read_corpus_table(spark, data_dir, "documents")
    shard_dir = scratch_path(spark, "shards")
    training_shards.write_shards(
        documents, BytePairCodec.from_rank_file(), shard_dir, TRAINING_ORDER_KEY
    )
    return training_shards.read_sequence_index(spark, shard_dir)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and the decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    codec = BytePairCodec.from_rank_file()
    encoded = repartition_small_input(documents).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte passages that also occur in an earlier document."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_bytes",
        (col("n_bytes") - length(utf8("kept"))).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(utf8("kept"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model fitted on the 90% training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.fit(documents.filter(~held_out))
    train_tokens = lit(model.lexicon.tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
