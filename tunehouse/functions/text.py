"""Predicates and conversions for staged string columns. Unparseable values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    try_validate_utf8,
    when,
)

from tunehouse.functions.columns import ColumnOrName, as_column

# Spark's casts also accept values such as '1d', '0x1p3' and 'NaN', so validate the format first.
_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return nullif(text, lit(""))


def fold_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents and Unicode normalization forms are preserved."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def truncate_to_bytes(text: ColumnOrName, max_bytes: int) -> Column:
    """Truncate the string to at most ``max_bytes`` UTF-8 bytes without splitting a code point."""
    utf8_bytes = as_column(text).cast("binary")
    prefixes = [
        substring(utf8_bytes, 1, max(max_bytes - dropped_bytes, 0)).cast("string")
        for dropped_bytes in range(4)
    ]
    return coalesce(*map(try_validate_utf8, prefixes))


def is_digits(text: ColumnOrName, max_digits: int) -> Column:
    """Check whether the string consists of 1 to ``max_digits`` ASCII digits."""
    return as_column(text).rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def digits_to_bigint(text: ColumnOrName, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint."""
    return when(is_digits(text, max_digits), as_column(text).try_cast("bigint"))


def to_int(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows 32 bits."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def is_finite(number: ColumnOrName) -> Column:
    """Check whether the number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def to_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Overflow yields infinity."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_finite_double(text: ColumnOrName) -> Column:
    """Like :func:`to_double`, but return null on overflow."""
    number = to_double(text)
    return when(is_finite(number), number)
