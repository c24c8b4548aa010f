"""Parse raw JSON records and validate them against a staging table's schema.

Spark's built-in JSON parse modes suit neither source: they reject quoted numbers, accept text after the
closing brace, and validate only the columns read downstream. Instead, every field is extracted as a string
in a single `from_json` call, then cast and validated with built-in functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playmart.folder import Folder
from playmart.functions.columns import pushdown_barrier
from playmart.functions.text import truncate_to_bytes, is_blank
from playmart.operators.partitioning import repartition_small_input
from playmart.schema import LOAD_ERRORS, TEXT_BYTES
from playmart.scratch import shared_folder
from playmart.sources.formats import RecordFormat
from playmart.sources.raw import resolve_line_numbers

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


class ParsedRecords:
    """Parsed records, classified as valid, invalid or blank.

    As a context manager, it persists the parsed rows in the shared directory so that multiple outputs reuse them.
    """

    def __init__(self, records: DataFrame, record_format: RecordFormat):
        self.format = record_format
        reason, column_name = _first_validation_error(record_format)
        self._rows = (
            with_json_object(
                repartition_small_input(records),
                _nested_string_fields(list(record_format.keys.values())),
            )
            .withColumns(_cast_fields(record_format))
            .select(
                "*",
                inline(array(struct(reason, column_name))).alias(
                    "reason", "column_name"
                ),
            )
            .withColumn("body", when(isnotnull("reason"), col("body")))
            .drop("record")
        )

    def __enter__(self) -> ParsedRecords:
        spark = self._rows.sparkSession
        self._folder = Folder(spark, shared_folder(spark))
        self._stored_as = self._folder.new_name("parsed-")
        self._rows.write.parquet(self._folder.path(self._stored_as))
        self._rows = spark.read.schema(self._rows.schema).parquet(
            self._folder.path(self._stored_as)
        )
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove_if_own(self._stored_as)

    def files(self) -> DataFrame:
        """Return the `file_path` of each file that produced at least one record."""
        return self._rows.select("file_path").distinct()

    def good(self, *metadata_columns: str) -> DataFrame:
        """Return valid staging rows, with any requested metadata columns (`file_path`, `line_no`) first."""
        valid_df, table = self.uncut(), self.format.table
        if "line_no" in metadata_columns:
            valid_df = resolve_line_numbers(valid_df, self._rows)
        if self.format.cut_text:
            valid_df = valid_df.withColumns(
                {
                    name: truncate_to_bytes(name, TEXT_BYTES)
                    for name in table.text_columns
                }
            )
        return valid_df.select(*metadata_columns, *table.columns)

    def uncut(self) -> DataFrame:
        """Return valid records with their `file_path`, without truncating strings."""
        return self._rows.filter("reason IS NULL")

    def bad(self) -> DataFrame:
        """Return invalid records as rows for the load-errors table."""
        invalid_df = resolve_line_numbers(
            self._rows.filter("reason != 'blank'"), self._rows
        )
        return invalid_df.withColumn("source", lit(self.format.source)).select(
            *LOAD_ERRORS.columns
        )


def with_json_object(
    records: DataFrame, fields: Sequence[StructField] = ()
) -> DataFrame:
    """Parse `fields` from `body` into a `record` column, which is null unless `body` is exactly one JSON object.

    `from_json` stops after the first value. To detect trailing content, the body is wrapped in an array
    and followed by a random sentinel that the input cannot forge.
    """
    sentinel = uuid.uuid4().hex
    wrapped_json = concat(
        lit('{"values":['), "body", lit(f',{{"_end":"{sentinel}"}}]}}')
    )
    element_type = StructType([*fields, StructField("_end", StringType())])
    schema = (
        StructType().add("values", ArrayType(element_type)).add("error", StringType())
    )
    values = col("_json.values")
    is_single_object = (
        isnull("_json.error")
        & (size(values) == 2)
        & (get(values, 1)["_end"] == sentinel)
    )
    return (
        records.withColumn(
            "_json",
            pushdown_barrier(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("record", pushdown_barrier(when(is_single_object, get(values, 0))))
        .drop("_json")
    )


@cache
def _cast_fields(record_format: RecordFormat) -> dict[str, Column]:
    """Build expressions that cast the fields of `record` to their target column types."""
    column_types = record_format.table.columns
    return {
        name: (
            _field(keys)
            if column_types[name] == "string"
            else _parse_number(keys, column_types[name])
        )
        for name, keys in record_format.keys.items()
    }


@cache
def _first_validation_error(record_format: RecordFormat) -> tuple[Column, Column]:
    """Build expressions for a cast record's rejection reason and the alphabetically first column with that error."""
    text_columns = record_format.table.text_columns
    cast_errors = {
        name: isnull(name) & (trim(_field(keys)) != "")
        for name, keys in record_format.keys.items()
        if name not in text_columns
    }
    length_errors = (
        {}
        if record_format.cut_text
        else {name: octet_length(name) > TEXT_BYTES for name in text_columns}
    )
    bad_number_column = _first_name_where(cast_errors)
    too_long_column = _first_name_where(length_errors)
    reason = (
        when(isnull("record"), when(is_blank("body"), "blank").otherwise("malformed"))
        .when(bad_number_column.isNotNull(), "bad_number")
        .when(too_long_column.isNotNull(), "too_long")
    )
    return reason, coalesce(bad_number_column, too_long_column)


def _first_name_where(conditions: dict[str, Column]) -> Column:
    return coalesce(
        *(when(conditions[name], name) for name in sorted(conditions)),
        lit(None).cast("string"),
    )


def _field(keys: Sequence[str]) -> Column:
    return col(".".join(f"`{key}`" for key in ("record", *keys)))


def _parse_number(keys: Sequence[str], data_type: str) -> Column:
    """Cast a quoted or unquoted numeric field to `data_type`, returning null if the value does not fit exactly."""
    text = trim(_field(keys))
    if data_type == "double":
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    # Unquoted decimals were parsed as doubles and may have lost precision. Re-read these rare values from `body`.
    path = "$" + "".join(f'["{key}"]' for key in keys)
    quoted_json = try_parse_json(
        regexp_replace("body", _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    )
    raw_text = trim(try_variant_get(quoted_json, path, "string"))
    int_value = transform(
        array(coalesce(raw_text, text)),
        lambda number: _parse_integer(number, data_type),
    )[0]
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).when(
        text.rlike(_DECIMAL_PATTERN), int_value
    )


def _parse_integer(text: Column, data_type: str) -> Column:
    """Cast a decimal string to an integer, or null if it has a nonzero fraction after applying its exponent."""
    digits = regexp_replace(text, "[eE].*|[^0-9]", "")
    integer_length = length(regexp_extract(text, "^[+-]?([0-9]*)", 1))
    exponent = zeroifnull(regexp_extract(text, "[eE](.*)", 1).try_cast("double"))
    trimmed_length = length(rtrim(digits, lit("0")))
    value = text.try_cast("decimal(38, 0)").try_cast(data_type)
    return when(trimmed_length == 0, lit(0).cast(data_type)).when(
        trimmed_length <= integer_length + exponent, value
    )


def _nested_string_fields(key_paths: Sequence[Sequence[str]]) -> list[StructField]:
    """Build nested schema fields with a string leaf for each key path."""
    fields = []
    for key in dict.fromkeys(path[0] for path in key_paths):
        child_paths = [path[1:] for path in key_paths if path[0] == key and path[1:]]
        fields.append(
            StructField(
                key,
                (
                    StructType(_nested_string_fields(child_paths))
                    if child_paths
                    else StringType()
                ),
            )
        )
    return fields
