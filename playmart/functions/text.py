"""Text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    java_method,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    trim,
    when,
)

from playmart.functions.columns import ColumnOrName, as_column


def truncate_to_bytes(text: ColumnOrName, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` UTF-8 bytes without splitting a code point.

    `length` counts leading bytes, so the first `max_bytes + 1` bytes count as exactly one more code point than fits.
    """
    text = as_column(text)
    prefix_length = length(
        substring(text.cast("binary"), 1, max_bytes + 1).cast("string")
    )
    return when(
        octet_length(text) > max_bytes, left(text, prefix_length - 1)
    ).otherwise(text)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only JSON whitespace."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def is_mobile(user_agent: ColumnOrName) -> Column:
    """Check whether the user agent contains 'mobile', ignoring case. Returns false for null."""
    return as_column(user_agent).ilike("%mobile%").eqNullSafe(True)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, lowercase independently of locale, and trim and collapse spaces.

    Spark has no NFC function, so this calls the ICU library bundled for collations. ASCII text skips the call.
    """
    text = as_column(text)
    nfc = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    normalized = when(octet_length(text) > length(text), nfc).otherwise(text)
    lowercased = collate(lower(collate(normalized, "UNICODE")), "UTF8_BINARY")
    return regexp_replace(trim(lowercased), " +", " ")
