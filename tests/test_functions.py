"""Tests that compare column expressions with plain Python reference results."""

import statistics
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, TimestampType

from adledger.functions import dates, numbers
from adledger.schemas import struct
from tests.builders import collect_dicts, frame

few_examples = settings(max_examples=8, deadline=None, database=None)

decimal_texts = st.from_regex(
    r" ?[+-]?([0-9]{1,20}(\.[059]{0,22})?|\.[0-9]{1,3})([eE][+-]?[0-9]{1,2})? ?",
    fullmatch=True,
)


def apply(spark, expression, values, data_type=StringType()):
    df = frame(spark, [{"x": value} for value in values], struct(x=data_type))
    return [
        row["y"] for row in collect_dicts(df.coalesce(1).select(expression.alias("y")))
    ]


def test_to_counter_parses_all_numeric_formats(spark):
    expected = {
        "12": 12,
        "12.0": 12,
        " 12 ": 12,
        "+12": 12,
        "1.2E1": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.4999999999999999999999": 12,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.5": None,
        "0e50": 0,
        "1e-999999999": 0,
        "1e2147483647": None,
    }
    assert apply(spark, numbers.to_counter("x"), expected) == list(expected.values())


@pytest.mark.parametrize("convert", [numbers.to_counter, numbers.to_amount])
def test_invalid_numbers_parse_to_null_not_zero(spark, convert):
    texts = ["", " ", "-", ".", "n/a", "NaN", "Infinity", "1,204", "1 2", "5d"]
    texts += ["0x1F", "1e", "1e400", "\t1", "1\n", "١", None]
    assert apply(spark, convert("x"), texts) == [None] * len(texts)


@few_examples
@given(st.lists(decimal_texts, min_size=20))
def test_numeric_parsing_matches_exact_decimal_arithmetic(spark, texts):
    def compute_expected(text):
        rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
        return [
            rounded if -(2**63) <= rounded < 2**63 else None,
            float(text),
            Decimal(text) != rounded,
        ]

    parsed = F.struct(
        numbers.to_counter("x"), numbers.to_amount("x"), numbers.has_fraction("x")
    )
    assert [list(row.values()) for row in apply(spark, parsed, texts)] == [
        *map(compute_expected, texts)
    ]


@few_examples
@given(st.lists(st.integers(-(10**14), 10**14).map(lambda n: n / 200), min_size=20))
def test_format_with_thousands_rounds_exact_value_half_to_even(spark, values):
    values = [
        *values,
        0.5,
        1.5,
        2.5,
        -0.25,
        0.125,
        2.675,
        0.005,
        0.015,
        1234567.5,
        2.0**62,
        1e23,
    ]
    for decimals in (0, 2):
        formatted = apply(
            spark, numbers.format_with_thousands("x", decimals), values, DoubleType()
        )
        assert formatted == [f"{value:,.{decimals}f}" for value in values]


def test_median_handles_odd_even_and_empty_arrays(spark):
    arrays = [[1.0], [1.0, 2.0], [1.0, 2.0, 9.0], [1.0, 2.0, 4.0, 9.0]]
    actual = apply(
        spark, numbers.median_of_sorted("x"), [*arrays, []], ArrayType(DoubleType())
    )
    assert actual == [*map(statistics.median, arrays), None]


def test_parse_iso_date_ignores_time_and_rejects_invalid_dates(spark):
    valid = [
        "2024-02-29",
        "2024-02-29T23:30:00-11:00",
        "2024-02-29T",
        "2024-02-29Tea\ntime",
    ]
    invalid = ["2023-02-29", "2024-02", "2024-2-9", "2024-02-29 10:00", "2024-02-29\n"]
    invalid += ["0000-01-01", "02/29/2024", "soon", "", None]
    actual = apply(spark, dates.parse_iso_date(F.col("x")), valid + invalid)
    assert actual == [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)


def test_date_and_hour_truncation_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2024)
    ]
    day_and_hour = F.struct(
        dates.to_utc_date("x").alias("day"),
        dates.truncate_to_utc_hour("x").alias("hour"),
    )
    assert apply(spark, day_and_hour, timestamps, TimestampType()) == [
        {
            "day": timestamp.date(),
            "hour": timestamp.replace(minute=0, second=0, microsecond=0),
        }
        for timestamp in timestamps
    ]
