"""Audits of the raw JSON, before it is staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    datediff,
    explode,
    lower,
    octet_length,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    when,
)

from playmart.functions.epoch import to_date
from playmart.functions.text import truncate_to_bytes
from playmart.operators.partitioning import repartition_small_input
from playmart.schema import TEXT_BYTES
from playmart.sources.formats import RecordFormat
from playmart.sources.records import ParsedRecords, with_json_object
from playmart.star.events import PLAY_PAGE, on_page, timed_events

# The date with which the last part of a path starts.
_FILE_DATE_PATTERN = r"(?:^|/)((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*\z"


def truncated_values(parsed: ParsedRecords) -> DataFrame:
    """List each text that the load cuts to the column width, with what remains of it."""
    return (
        parsed.uncut()
        .unpivot("file_path", parsed.format.table.text_columns, "column_name", "value")
        .withColumn("original_bytes", octet_length("value"))
        .filter(col("original_bytes") > TEXT_BYTES)
        .withColumn("kept_value", truncate_to_bytes("value", TEXT_BYTES))
        .withColumn("kept_bytes", octet_length("kept_value"))
        .select(
            "file_path", "column_name", "original_bytes", "kept_bytes", "kept_value"
        )
    )


def schema_drift(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Count the top-level keys and JSON types that well-formed records hold, declared or not.

    Records come in few shapes. They are counted by shape, and only one example of each is taken apart.
    """
    shapes = (
        with_json_object(repartition_small_input(records))
        .filter("record IS NOT NULL")
        .groupBy(schema_of_variant(try_parse_json("body")))
        .agg(
            count("*").alias("records"),
            F.min("file_path").alias("first_file"),
            any_value("body").alias("body"),
        )
    )
    fields = explode(try_parse_json("body").cast("map<string, variant>")).alias(
        "json_key", "value"
    )
    declared_keys = [keys[0] for keys in record_format.keys.values()]
    return (
        shapes.select("records", "first_file", fields)
        .groupBy("json_key", _json_type("value").alias("json_type"))
        .agg(F.sum("records").alias("records"), F.min("first_file").alias("first_file"))
        .withColumn("declared", col("json_key").isin(declared_keys))
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count events by the date that their file's name starts with, and by how many days earlier they happened."""
    return (
        timed_events(events)
        .withColumn(
            "file_date",
            regexp_extract("file_path", _FILE_DATE_PATTERN, 1).try_cast("date"),
        )
        .filter("file_date IS NOT NULL")
        .groupBy("file_date", datediff("file_date", to_date("ts")).alias("days_late"))
        .agg(count("*").alias("events"), count_if(on_page(PLAY_PAGE)).alias("plays"))
    )


def _json_type(variant: str) -> Column:
    kind = lower(regexp_extract(schema_of_variant(variant), "^[A-Z]+", 0))
    is_named_alike = kind.isin("string", "boolean", "array", "object")
    return when(is_named_alike, kind).when(kind == "void", "null").otherwise("number")
