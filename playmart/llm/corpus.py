"""Corpus table access and the document conventions shared by all operators.

A document is a row with an integer `doc_id` and a `text`. Operators read no other columns unless
documented, so additional columns may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, translate, xxhash64

from playmart.functions.columns import ColumnOrName, as_column
from playmart.sources.dataset import table_path

# Sentinel that makes documents with a null id sort last.
MAX_DOC_ID = 2**63 - 1

DOCUMENT_KEY = ("ordinal", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, table_name))


def identity() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns, which distinguish texts even when ids are duplicated or null."""
    return [ordinal().alias("ordinal"), xxhash64("text").alias("text_hash")]


def ordinal() -> Column:
    """Return the document id, or `MAX_DOC_ID` if it is null."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def is_held_out(num_folds: int) -> Column:
    """Flag one in `num_folds` documents as held out from training, by id checksum. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def utf8(text: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of `text`, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
