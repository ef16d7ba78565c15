"""Parse raw JSON lines into typed rows and report why invalid lines are rejected.

The functions take a batch or streaming DataFrame with ``object_key``, ``line_no`` and ``raw_line``.
They process lines under the path map's key prefix and skip those that are empty or contain only spaces.
A null line indicates a file that could not be read.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode_outer,
    trim,
)

from tunehouse.functions.columns import with_pushdown_barrier
from tunehouse.functions.json_text import parse_for_paths, extract_path_values
from tunehouse.functions.text import truncate_to_bytes, to_finite_double, to_int
from tunehouse.operators.joins import union_all
from tunehouse.schema import MAX_TEXT_BYTES
from tunehouse.sources.inputs import LINE_COLUMNS
from tunehouse.sources.path_maps import PathMap
from tunehouse.storage import TableSpec

logger = logging.getLogger(__name__)

ERROR_REASONS = {
    "unreadable": "File cannot be read from this line on",
    "malformed": "Line is not a valid JSON object",
    "missing_required": "Required column has no value",
    "bad_number": "Value is not a number of the column's type",
    "too_long": f"Text is longer than {MAX_TEXT_BYTES} bytes",
}

ERROR_CONTEXT_COLUMNS = ("raw_line", "texts")

_NUMERIC_PARSERS = {"int": to_int, "double": to_finite_double}


def extract_mapped_values(lines: DataFrame, path_map: PathMap) -> DataFrame:
    """Extract the string value at each JSON path into ``texts``, which is null if the line is not a JSON object."""
    filtered = lines.filter(
        col("object_key").startswith(path_map.key_prefix)
        & ~trim("raw_line").eqNullSafe("")
    )
    parsed = filtered.withColumn(
        "parsed", with_pushdown_barrier(parse_for_paths("raw_line", path_map.jsonpaths))
    )
    return parsed.select(
        *LINE_COLUMNS,
        extract_path_values("parsed", "raw_line", path_map.jsonpaths).alias("texts"),
    )


def validate_lines(lines: DataFrame, path_map: PathMap, spec: TableSpec) -> DataFrame:
    """Return each line's table columns, source location, ``rejected`` flag and, if rejected, error context."""
    error_context = [
        f"IF(rejected, {name}, NULL) AS {name}" for name in ERROR_CONTEXT_COLUMNS
    ]
    return _parse_and_flag_lines(lines, path_map, spec).selectExpr(
        *spec.columns, "object_key", "line_no", *error_context, "rejected"
    )


def get_valid_rows(lines: DataFrame, path_map: PathMap, spec: TableSpec) -> DataFrame:
    """Return the rows that pass validation, with their source ``object_key`` and ``line_no``."""
    return (
        _parse_and_flag_lines(lines, path_map, spec)
        .filter("NOT rejected")
        .selectExpr("object_key", "line_no", *spec.columns)
    )


def line_faults(rejected_lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return error records for the lines rejected by :func:`validate_lines`.

    A malformed or unreadable line produces one record; other lines produce one per invalid column.
    ``position`` is the 1-based index of the invalid value's first occurrence in the line, or 0 if not found.
    """
    # A malformed line has no error codes, so the outer explode yields one row with a null column index.
    error_codes = posexplode_outer(
        expr(f"IF(texts IS NULL, NULL, array({_build_error_codes_sql(spec)}))")
    ).alias("column", "code")
    errors = rejected_lines.select(*LINE_COLUMNS, "texts", error_codes)
    errors = errors.filter("code IS NOT NULL OR column IS NULL").withColumns(
        {
            "colname": coalesce(get(lit(list(spec.columns)), "column"), lit("")),
            "type": get(lit(list(spec.columns.values())), "column"),
            "raw_field_value": get("texts", "column"),
            "err_code": expr(
                "coalesce(code, IF(raw_line IS NULL, 'unreadable', 'malformed'))"
            ),
        }
    )
    reasons_by_code = map_from_arrays(
        lit(list(ERROR_REASONS)), lit(list(ERROR_REASONS.values()))
    )
    return errors.select(
        lit(spec.name).alias("target_table"),
        col("object_key").alias("filename"),
        col("line_no").alias("line_number"),
        "colname",
        "type",
        expr("coalesce(instr(raw_line, nullif(raw_field_value, '')), 0) AS position"),
        "raw_line",
        "raw_field_value",
        "err_code",
        reasons_by_code[col("err_code")].alias("err_reason"),
        "texts",
    )


def coerce_values(raw_values: Column, spec: TableSpec) -> list[Column]:
    """Convert a ``texts`` array to table columns, truncating long strings and setting invalid numbers to null."""
    converters = {
        "string": lambda text: truncate_to_bytes(text, MAX_TEXT_BYTES),
        **_NUMERIC_PARSERS,
    }
    return [
        converters[data_type](raw_values[index]).alias(name)
        for index, (name, data_type) in enumerate(spec.columns.items())
    ]


def load_by_path_maps(
    lines: DataFrame, path_maps: Iterable[PathMap], spec: TableSpec
) -> DataFrame:
    """Union the valid rows from every path map that targets the table, tagged with ``map_name``.

    Maps whose path count does not match the column count are skipped with a logged warning.
    """
    lineage_columns = {
        "map_name": "string",
        "object_key": "string",
        "line_no": "bigint",
    }
    dfs = [
        TableSpec(spec.name, {**lineage_columns, **spec.columns}).empty(
            lines.sparkSession
        )
    ]
    for path_map in path_maps:
        if path_map.target_table != spec.name:
            continue
        if path_map.fits(spec):
            dfs.append(
                get_valid_rows(lines, path_map, spec).withColumn(
                    "map_name", lit(path_map.map_name)
                )
            )
        else:
            logger.warning("skipped: %s", _format_path_count_mismatch(path_map, spec))
    return union_all(dfs)


def _parse_and_flag_lines(
    lines: DataFrame, path_map: PathMap, spec: TableSpec
) -> DataFrame:
    if not path_map.fits(spec):
        raise ValueError(_format_path_count_mismatch(path_map, spec))
    value_exprs = [
        f"texts[{index}] AS `{name}`" for index, name in enumerate(spec.columns)
    ]
    numeric_columns = {
        name: _NUMERIC_PARSERS[data_type](name)
        for name, data_type in spec.columns.items()
        if data_type != "string"
    }
    typed = (
        extract_mapped_values(lines, path_map)
        .selectExpr("*", *value_exprs)
        .withColumns(numeric_columns)
    )
    is_rejected = expr(
        f"texts IS NULL OR coalesce({_build_error_codes_sql(spec)}) IS NOT NULL"
    )
    return typed.withColumn("rejected", with_pushdown_barrier(is_rejected))


def _build_error_codes_sql(spec: TableSpec) -> str:
    """Build SQL expressions giving the error code, or null if valid, for each typed column of a well-formed line."""

    def build_case_expr(index: int, name: str, data_type: str) -> str:
        checks = (
            {"missing_required": f"texts[{index}] IS NULL"}
            if name in spec.required
            else {}
        )
        if data_type == "string":
            checks["too_long"] = f"octet_length(`{name}`) > {MAX_TEXT_BYTES}"
        else:
            checks["bad_number"] = f"`{name}` IS NULL AND texts[{index}] IS NOT NULL"
        return (
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN '{error_code}'"
                for error_code, condition in checks.items()
            )
            + " END"
        )

    return ", ".join(
        build_case_expr(index, *column)
        for index, column in enumerate(spec.columns.items())
    )


def _format_path_count_mismatch(path_map: PathMap, spec: TableSpec) -> str:
    return f"map {path_map.map_name} has {len(path_map.jsonpaths)} paths, {spec.name} has {len(spec.columns)} columns"
