"""Tests for scalar column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, TimestampNTZType

from tallyframe.functions import columns, dates, missing, numeric, parsing
from tests.compare import column_values

NAN = math.nan


@pytest.fixture
def evaluate(table):
    """Return a function that evaluates a column expression on values of a given type."""

    def evaluate_expression(expression, type_name, values):
        df = table(f"x {type_name}", values)
        return column_values(df.select(expression(col("x")).alias("y")), "y")

    return evaluate_expression


def test_replaces_placeholder_with_null_or_string(evaluate):
    races = ["-", "a-b", None]
    assert evaluate(missing.replace_placeholder, "string", races) == [None, "a-b", None]
    replaced = evaluate(
        lambda x: missing.replace_placeholder(x, "-", "null"), "string", races
    )
    assert replaced == ["null", "a-b", None]


def test_impute_constant_fills_null_but_not_nan(evaluate):
    imputed, unchanged = evaluate(missing.impute_constant, "double", [None, NAN])
    assert imputed == -99 and math.isnan(unchanged)


def test_sentinel_and_nan_become_null(evaluate):
    weights = [-99.0, NAN, None, 0.0, -98.0]
    assert evaluate(missing.known_or_null, "double", weights) == [
        None,
        None,
        None,
        0.0,
        -98.0,
    ]


def test_binarize_returns_zero_at_threshold_and_for_missing_values(evaluate):
    flags = evaluate(
        lambda x: numeric.binarize(x, 112.25), "double", [112.25, 112.26, None, NAN]
    )
    assert flags == [0.0, 1.0, 0.0, 0.0]


def test_pounds_to_kilograms_returns_float32(evaluate):
    kilograms = evaluate(numeric.pounds_to_kilograms, "double", [100.0, None, NAN])
    assert kilograms == [float(np.float32(45.36)), None, None]


def test_threshold_index_counts_thresholds_strictly_below_value(table):
    thresholds = [30.0, 20.0, 10.0, 20.0]
    rows = [(value, thresholds) for value in (10.0, 11.0, 20.0, 21.0, 31.0, None, NAN)]
    df = table("x double, cuts array<double>", [*rows, (1.0, []), (1.0, None)])
    result_df = df.select(numeric.threshold_index(col("x"), col("cuts")).alias("y"))
    assert column_values(result_df, "y") == [0, 1, 1, 3, 4, None, None, 0, None]


def test_growth_rate_from_zero_is_null(evaluate):
    assert evaluate(lambda x: numeric.growth_rate(lit(3), x), "int", [2, 0]) == [
        0.5,
        None,
    ]


@pytest.mark.parametrize(
    "type_name, readings",
    [
        (
            "boolean",
            {"TRUE": True, "false": False, "yes": None, "1": None, " true": None},
        ),
        (
            "int",
            {
                "+7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "1\n": None,
            },
        ),
        ("bigint", {"2147483648": 2**31, "9" * 20: None}),
        (
            "double",
            {
                "1.5e2": 150.0,
                ".5": 0.5,
                "NaN": None,
                "1d": None,
                "0x1p3": None,
                ".": None,
            },
        ),
        (
            "timestamp",
            {"2010-03-14 02:30:00": datetime(2010, 3, 14, 2, 30), "2010-03-14": None},
        ),
    ],
)
def test_parses_strings_strictly(evaluate, type_name, readings):
    values = evaluate(
        lambda x: parsing.parse_as(x, type_name), "string", list(readings)
    )
    assert values == list(readings.values())


def test_parse_as_rejects_unknown_type(spark):
    with pytest.raises(ValueError, match="cannot read text as 'money'"):
        parsing.parse_as(lit("1"), "money")


def test_parses_only_valid_month_first_timestamps(evaluate):
    inputs = [
        "2/3/2001 4:05",
        "2/29/2012 23:59",
        "2/29/2011 0:00",
        "1/1/0000 0:00",
        "1/1/2011 0:60",
    ]
    expected = [
        datetime(2001, 2, 3, 4, 5),
        datetime(2012, 2, 29, 23, 59),
        None,
        None,
        None,
    ]
    assert evaluate(parsing.parse_month_first_time, "string", inputs) == expected


def test_very_long_number_list_does_not_overflow_the_stack(evaluate):
    numbers = [float(n) for n in range(50_000)]
    assert evaluate(parsing.parse_number_list, "string", [str(numbers)]) == [numbers]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_day_parses_strings_strictly_by_default(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["2/3/2001 4:05", None]
    invalid = ["x", "2/30/2011 10:00", "2/3/2001 4:05:06"]
    expected = [date(2001, 2, 3), None]
    assert (
        evaluate(lambda x: dates.to_day(x, StringType()), "string", valid) == expected
    )
    lenient = evaluate(
        lambda x: dates.to_day(x, StringType(), strict=False), "string", valid + invalid
    )
    assert lenient == [*expected, None, None, None]
    with pytest.raises(PySparkException, match="not a date"):
        evaluate(lambda x: dates.to_day(x, StringType()), "string", invalid)


def test_to_day_truncates_timestamp_to_date(evaluate):
    timestamps = [datetime(2010, 12, 31, 23, 59)]
    days = evaluate(
        lambda x: dates.to_day(x, TimestampNTZType()), "timestamp_ntz", timestamps
    )
    assert days == [date(2010, 12, 31)]


def test_week_end_aligns_with_reference_weekday(evaluate):
    days = [
        date(2011, 12, 3),
        date(2011, 12, 4),
        date(2011, 12, 10),
        date(2011, 12, 11),
    ]
    actual = evaluate(lambda x: dates.week_end(x, date(2011, 12, 10)), "date", days)
    assert actual == [
        date(2011, 12, 3),
        date(2011, 12, 10),
        date(2011, 12, 10),
        date(2011, 12, 17),
    ]


def test_comparison_periods_are_adjacent():
    previous, current = dates.comparison_periods(date(2012, 8, 31), months=6)
    assert previous == dates.Period(date(2011, 8, 31), date(2012, 2, 28))
    assert current == dates.Period(date(2012, 2, 29), date(2012, 8, 31))


def test_literal_array_preserves_full_precision(evaluate):
    numbers = [0.1, 1 / 3, -5e-324, 1.7976931348623157e308, math.inf]
    assert evaluate(lambda _: columns.literal_array(numbers), "int", [0]) == [numbers]
    assert evaluate(lambda _: columns.literal_array([]), "int", [0]) == [[]]


def test_generates_snake_case_and_unique_column_names():
    headers = ["Hero ID", "StockCode", "Eye color", "Vision - X-Ray", "_c0"]
    expected = ["hero_id", "stock_code", "eye_color", "vision_x_ray", "c0"]
    assert [columns.snake_case(header) for header in headers] == expected
    assert columns.unique_column_name("salt", ["_SALT", "__salt"]) == "___salt"
