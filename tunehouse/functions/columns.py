"""Small helpers for building column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, transform

ColumnOrName = Column | str

FINGERPRINT_TYPE = "struct<high:bigint,low:bigint>"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown. Use at most once per ``select``.

    The optimizer inlines a plain projection into every filter that references it, which would parse
    the same line repeatedly. Generator output is not inlined.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the columns so that wide rows can be compared cheaply.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )
