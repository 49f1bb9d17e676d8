"""Tests for IQR fences, outlier flags and iterative trimming."""

import math
import random

import pytest

from tallyframe.operators import outliers
from tests.compare import assert_rows_equal, column_values


def test_fences_are_inclusive(table):
    df = table(
        "`a.b` double", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 13.0, None, math.nan]
    )
    fences = outliers.fit_fences(df, ["a.b"])
    assert fences == {"a.b": outliers.Fences(2, 6, -4, 12)}
    flags = column_values(outliers.flag_outliers(df, fences), "a.b_out")
    assert flags == [0] * 7 + [1, None, None]


def test_fences_are_computed_independently_per_column(table):
    df = table("x int, y int", [(1, None), (2, None), (3, None), (9, None)])
    expected = [("x", 4, 1.0, 3.0, -1.0, 5.0, 1), ("y", 0, None, None, None, None, 0)]
    assert_rows_equal(outliers.iqr_fences(df, ["x", "y"], k=1), expected)


def test_any_deviation_is_an_outlier_when_iqr_is_zero(table):
    rows = [("flat", x) for x in [1, 5, 5, 5, 5, 5, 5, 6]] + [(None, 3)]
    counts = outliers.grouped_outlier_counts(
        table("value string, x int", rows), "x", ["value"]
    )
    expected = [
        ("flat", 8, 5.0, 5.0, 5.0, 5.0, 1, 1),
        (None, 1, 3.0, 3.0, 3.0, 3.0, 0, 0),
    ]
    assert_rows_equal(counts, expected)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("seed", range(3))
def test_trim_outliers_matches_python_reference(table, seed):
    rng = random.Random(seed)
    values = [
        round(rng.choice([-1, 1, 1, 1]) * rng.paretovariate(0.8), 1) for _ in range(300)
    ]
    expected, sample = [], sorted(values)
    while not expected or expected[-1][-1]:
        q1 = sample[math.ceil(len(sample) / 4) - 1]
        q3 = sample[math.ceil(3 * len(sample) / 4) - 1]
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in sample if low <= value <= high]
        mean = sum(sample) / len(sample)
        expected.append(
            (
                len(expected) + 1,
                len(sample),
                mean,
                low,
                high,
                len(sample) - len(inliers),
            )
        )
        sample = inliers
    assert len(expected) > 2
    assert_rows_equal(outliers.trim_outliers(table("x double", values), "x"), expected)


def test_trim_outliers_rejects_negative_iqr_multiplier(spark):
    with pytest.raises(ValueError, match="must not be negative"):
        outliers.trim_outliers(spark.range(9), "id", k=-1)
