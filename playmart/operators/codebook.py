"""Dictionary encoding of long, frequently repeated strings, to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    substr,
    when,
)

from playmart.operators.frames import union_all
from playmart.scratch import scratch_table

# These limits bound the size of the broadcast dictionary. Any other string is kept in full, after the literal prefix.
MAX_TEXTS = 20_000
MAX_TEXT_BYTES = 256
_LITERAL_PREFIX = "="


@dataclass(frozen=True)
class Codebook:
    """Dictionary of the most frequent strings in `columns`, stored as an array in one row. A string's code is its index."""

    columns: Sequence[str]
    texts: DataFrame

    @classmethod
    def of(cls, columns: Sequence[str], *tables: DataFrame) -> Codebook:
        values = union_all(
            df.select(explode(array(*columns)).alias("text")) for df in tables
        )
        counts = (
            values.filter(octet_length("text") <= MAX_TEXT_BYTES)
            .groupBy("text")
            .count()
        )
        most_frequent = counts.orderBy(desc("count"), "text").limit(MAX_TEXTS)
        return cls(
            columns,
            scratch_table(most_frequent.agg(collect_list("text").alias("texts"))),
        )

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Dictionary-encode the strings in `columns`, preserving nulls."""
        for name in self.columns:
            codes = broadcast(
                self.texts.select(posexplode("texts").alias("_code", name))
            )
            encoded = coalesce(
                col("_code").cast("string"), concat(lit(_LITERAL_PREFIX), name)
            )
            rows = (
                rows.join(codes, name, "left")
                .withColumn(name, encoded)
                .select(*rows.columns)
            )
        return rows

    def restore(self, rows: DataFrame) -> DataFrame:
        """Decode the columns encoded by `shorten`. This needs no join, so sort order is preserved."""

        def decode(encoded: Column) -> Column:
            dictionary_value = get(self.texts.scalar(), encoded.try_cast("int"))
            return when(
                encoded.startswith(_LITERAL_PREFIX), substr(encoded, lit(2))
            ).otherwise(dictionary_value)

        return rows.withColumns({name: decode(col(name)) for name in self.columns})
