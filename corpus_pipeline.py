"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input schema. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from playmart.llm.bpe import BytePairCodec
from playmart.llm.corpus import read_corpus_table, utf8
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.queries import quality_classifier
from playmart.llm.repeated_passages import remove_repeated_passages
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.stages import run_stages
from playmart.operators.partitioning import repartition_small_input
from playmart.scratch import scratch_path
from playmart.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Null text is scored as empty."""
    return quality_classifier(spark, sf_dir).drop_poor(repartition_small_input(docs))


def keep_one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage from all but its earliest document, and recompute `n_chars`.

    Documents emptied by the removal are dropped; texts that were already null or empty are kept.
    """
    deduped = remove_repeated_passages(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `doc_id`, `token_ids`, `n_tokens` and a round-trip flag. Null text has no tokens."""
    codec = BytePairCodec.from_rank_file()
    checksum = sha2(utf8("text"), 256).alias("checksum")
    encoded = repartition_small_input(docs).select(
        "doc_id", checksum, codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        "coded.token_ids",
        size("coded.token_ids").cast("bigint").alias("n_tokens"),
        (sha2("coded.decoded", 256) == col("checksum")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, checkpointing each result to shared scratch storage as Parquet."""
    return run_stages(spark, STAGES, sf_dir, scratch_path(spark, "corpus"))


def main(argv: Sequence[str] | None = None) -> None:
    """Clean and tokenize a corpus. Rerunning with the same directories resumes after the last completed stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--master", help="Spark master, if not that of spark-submit")
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result and the record of every stage",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    run_stages(build_session(args.master), STAGES, args.data, args.output)


if __name__ == "__main__":
    main()
