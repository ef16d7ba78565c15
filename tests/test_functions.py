"""Tests for text, timestamp and geospatial column expressions."""

import datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import rows
from tests.support.sessions import settings
from tunehouse.functions import columns, epoch, geo, http, text


def apply_column_function(spark, function, inputs, data_type="string"):
    df = rows.values(spark, f"position int, value {data_type}", enumerate(inputs))
    return [
        result
        for _, result in sorted(df.select("position", function("value")).collect())
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_finite_double_parses_only_finite_decimal_numbers(spark, ansi):
    valid_cases = {"200.5": 200.5, " -1e2 ": -100.0, "+.5": 0.5, "5.": 5.0}
    invalid_inputs = [
        None,
        "",
        "n/a",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "\t1",
        "1\n",
        "1,5",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply_column_function(
            spark, text.to_finite_double, [*valid_cases, *invalid_inputs]
        )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_to_int_parses_only_32_bit_integers(spark):
    inputs = ["+7", "-2147483648", "2147483648", "7.0", "7e0", ""]
    assert apply_column_function(spark, text.to_int, inputs) == [
        7,
        -(2**31),
        None,
        None,
        None,
        None,
    ]


def test_parse_epoch_ms_requires_one_to_thirteen_ascii_digits(spark):
    inputs = ["0", "007", "9" * 13, "1" * 14, "-1", "+1", " 1", "1\n", "1.0", "١", ""]
    assert apply_column_function(spark, epoch.parse_epoch_ms, inputs) == [
        0,
        7,
        10**13 - 1,
        *[None] * 8,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_to_start_time_truncates_to_seconds_in_any_time_zone(spark, zone):
    # The second timestamp falls in a DST gap in America/New_York.
    expected = [
        datetime.datetime(2018, 11, 2, 1, 25, 34),
        datetime.datetime(2025, 3, 9, 2, 30),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            apply_column_function(
                spark, epoch.to_start_time, [1541121934796, 1741487400999], "bigint"
            )
            == expected
        )


def test_weeks_start_on_monday(spark):
    week_starts = apply_column_function(
        spark, epoch.to_week_start, [0, rows.MONDAY_MS - 1, rows.MONDAY_MS], "bigint"
    )
    assert list(map(str, week_starts)) == ["1969-12-29", "2024-12-30", "2025-01-06"]


def test_fold_text_normalizes_only_case_and_spaces(spark):
    assert apply_column_function(
        spark, text.fold_text, ["  ÉTÉ   Indien ", "a\tb", None]
    ) == ["été indien", "a\tb", None]


def test_missing_user_agent_fields_default_to_unknown(spark):
    user_agents = ['"App/5.2 ( Phone OS ; phone)"', "Solo", "/1 (Open", None]
    assert apply_column_function(spark, http.client_app, user_agents) == [
        "App",
        "Solo",
        "unknown",
        "unknown",
    ]
    assert apply_column_function(spark, http.client_platform, user_agents) == [
        "Phone OS",
        "unknown",
        "Open",
        "unknown",
    ]


def test_great_circle_distance_wraps_across_antimeridian(spark):
    def distance_to(longitude):
        return geo.great_circle_km(lit(0.0), lit(179.5), lit(0.0), longitude)

    assert apply_column_function(
        spark, distance_to, [-179.5, -0.5], "double"
    ) == pytest.approx([111.195, 20015.087], abs=1e-3)


def test_fingerprint_distinguishes_nulls_empty_strings_and_shifted_values(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = rows.values(spark, "one string, two string", pairs * 2)
    assert df.select(columns.fingerprint(df.columns)).distinct().count() == len(pairs)
