"""Functions for extracting values from JSON Lines, where each line should be a strictly valid JSON object.

Supported JSONPath syntax is ``$`` followed by ``['key']`` or ``[index]`` segments. Keys are case-sensitive.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    left,
    length,
    lit,
    ltrim,
    regexp_replace,
    rtrim,
    schema_of_variant,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from tunehouse.functions.columns import ColumnOrName, as_column, let

_PATH = re.compile(r"\$(?:\['[^']*'\]|\[0*[0-9]{1,9}\])+")
_FIRST_KEY = re.compile(r"\$\['([^']*)'\]")

# Path keys cannot contain single quotes, so this name cannot collide with a mapped field.
_CORRUPT_RECORD_COLUMN = "'broken'"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark's JSON parsers round-trip numbers through a double, which can reformat them or lose precision. Where that
# matters, each number is quoted and prefixed with this marker before parsing, then restored after extraction.
_NUMBER_MARKER = "number-8c1f5e0a7b3d4962:"
_UP_TO_NUMBER = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)"""
_MARKED_NUMBER = rf'"{_NUMBER_MARKER}([^"]*)"|\A{_NUMBER_MARKER}'


def first_key(path: str | None) -> str | None:
    """Return the top-level key of a path, or None if it has none."""
    match = _is_path(path) and _FIRST_KEY.match(path)
    return match[1] if match else None


def parse_object(line: ColumnOrName) -> Column:
    """Parse the line as a variant, returning null unless it is a strictly valid JSON object."""
    return when(as_column(line).rlike(r"\A[ \t\r\n]*\{"), try_parse_json(line))


def parse_variant_map(line: ColumnOrName) -> Column:
    """Parse the top-level fields into a ``map<string,variant>``, returning null unless the line is a JSON object."""
    return try_variant_get(parse_object(line), "$", "map<string,variant>")


def parse_string_map(line: ColumnOrName) -> Column:
    """Like :func:`parse_variant_map`, but return strings unescaped and other values as JSON text."""
    string_map = transform_values(
        from_json(_mark_numbers(line), "map<string,string>"),
        lambda key, value: _unmark_numbers(value),
    )
    return when(parse_object(line).isNotNull(), string_map)


def parse_for_paths(line: ColumnOrName, paths: Sequence[str | None]) -> Column:
    """Parse the line into the intermediate form that :func:`extract_path_values` needs for these paths.

    Top-level keys are extracted in a single streaming pass, which is twice as fast as building and
    traversing the full document required for nested paths.
    """
    keys = _get_top_level_keys(paths)
    if not keys:
        return when(parse_object(line).isNotNull(), _mark_numbers(line))
    # Rename fields by position because Spark resolves names case-insensitively.
    field_names = [*_make_field_names(paths), "broken"]
    return from_json(
        line,
        _build_string_schema([*keys, _CORRUPT_RECORD_COLUMN]),
        _STRICT_JSON_OPTIONS,
    ).cast(_build_string_schema(field_names))


def extract_path_values(
    parsed_col: str, line_col: str, paths: Sequence[str | None]
) -> Column:
    """Return an array with the string value at each path, or null unless the line is a strictly valid JSON object.

    ``parsed_col`` must hold the result of :func:`parse_for_paths` on ``line_col``. Strings are unescaped
    and other values are returned as JSON text, with numbers in their original format. JSON nulls,
    missing paths and paths with unsupported syntax all produce null elements.
    """
    keys = _get_top_level_keys(paths)
    if not keys:
        return when(
            col(parsed_col).isNotNull(), _extract_nested_values(col(parsed_col), paths)
        )

    quoted_keys = lit([json.dumps(key, ensure_ascii=False) for key in keys])
    key_paths = lit(list(paths))

    def restore_number_format(value: Column, index: Column) -> Column:
        original_value = _unmark_numbers(
            _extract_path_text(_mark_numbers(line_col), key_paths[index])
        )
        return coalesce(
            when(
                _may_be_reformatted_number(value, quoted_keys[index], col(line_col)),
                original_value,
            ),
            value,
        )

    values = expr(
        f"array({', '.join(f'{parsed_col}.{name}' for name in _make_field_names(paths))})"
    )
    return when(
        expr(f"{parsed_col} IS NOT NULL AND {parsed_col}.broken IS NULL"),
        transform(values, restore_number_format),
    )


def value_type(value: Column, line: Column, key: Column) -> Column:
    """Return the JSON type of the variant ``value`` found under ``key`` in ``line``, or null for JSON null.

    A number is an integer if its literal has no decimal point or exponent. Variants do not preserve
    the format of numbers beyond 64 bits, so those rare values are re-parsed from the raw line.
    """
    exceeds_int64 = F.abs(value.try_cast("double")) >= 2.0**63
    is_integer_literal = try_element_at(
        from_json(line, "map<string,string>"), key
    ).rlike(r"\A-?[0-9]+\z")
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "integer")
        .when(spark_type == "VOID", None)
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(exceeds_int64, when(is_integer_literal, "integer").otherwise("float"))
        .otherwise("float")
    )


def _is_path(path: str | None) -> bool:
    return bool(_PATH.fullmatch(path or ""))


def _get_top_level_keys(paths: Sequence[str | None]) -> list[str]:
    """Return the keys if every path is a distinct top-level key, otherwise an empty list."""
    keys = [match[1] for path in paths if (match := _FIRST_KEY.fullmatch(path or ""))]
    return keys if len(set(keys)) == len(paths) else []


def _make_field_names(paths: Sequence[str | None]) -> list[str]:
    return [f"value_{index}" for index in range(len(paths))]


def _build_string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _may_be_reformatted_number(
    value: Column, quoted_key: Column, line: Column
) -> Column:
    """Check whether a parsed value may contain a number and either differs from the raw text or has a repeated key."""

    def substring_by_key(count: int) -> Column:
        return call_function("substring_index", line, quoted_key, lit(count))

    may_be_number = value.contains(".") | value.isin("0", '"Infinity"', '"-Infinity"')
    may_contain_number = when(value < ":", may_be_number).otherwise(
        value.startswith("[") | value.startswith("{")
    )
    text_after_key = left(ltrim(substring_by_key(-1), lit(' :"')), length(value) + 1)
    is_unverified = (rtrim(text_after_key, lit(' ,}"')) != value) | (
        substring_by_key(2) != line
    )
    return value.isNotNull() & may_contain_number & is_unverified


def _extract_nested_values(marked_json: Column, paths: Sequence[str | None]) -> Column:
    def variant_to_string(value: Column, path: Column) -> Column:
        # Variants sort object keys, so extract objects from the JSON text to preserve key order.
        object_json = when(
            schema_of_variant(value).contains("OBJECT"),
            _extract_path_text(marked_json, path),
        )
        return _unmark_numbers(coalesce(object_json, value.cast("string")))

    def extract_values(document: Column) -> Column:
        values = [
            try_variant_get(document, path, "variant") if _is_path(path) else lit(None)
            for path in paths
        ]
        return zip_with(
            array(*values).cast("array<variant>"),
            lit(list(paths)).cast("array<string>"),
            variant_to_string,
        )

    return let(try_parse_json(marked_json), extract_values)


def _extract_path_text(line: Column, path: Column) -> Column:
    return call_function("get_json_object", line, path)


def _mark_numbers(line: ColumnOrName) -> Column:
    return regexp_replace(line, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def _unmark_numbers(text: Column) -> Column:
    return regexp_replace(text, _MARKED_NUMBER, "$1")
