"""Test helpers for the corpus operators. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds

from playmart.definitions import statement
from playmart.operators.frames import literal_rows
from playmart.sources.dataset import table_path
from tests.support import assert_same_rows

# Column names the operators use internally. Test inputs include them with a different type to expose collisions.
CLASHING_COLUMNS = "ordinal text_hash row words block fingerprint group score count rank kept document part".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12 + 3 = 15 !!",
    "ÉCOLE École école İstanbul STRASSE ẞ",
    "日本語のテキスト　と 空白   nbsp  em \x85next \x1c",
    "emoji 🎧🎧 and a NUL \x00 byte",
    "it's  they'll   'S\n\n  'tis <|endoftext|>  ",
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    string_columns = {
        name: lit(f"own {name}") for name in [*CLASHING_COLUMNS, "dotted.name"]
    }
    return df.withColumns(string_columns | {"spans": timestamp_seconds(lit(86_400))})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, with extra columns to test for name collisions."""
    return with_clashing_columns(
        literal_rows(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def assert_matches_corpus_sql(
    actual_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query on the corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        actual = actual_df.toArrow()
        expected = pa.table(connection.sql(statement(query_name)))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
