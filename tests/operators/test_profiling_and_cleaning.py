"""Tests for profiling and cleaning on arbitrary schemas, including names that need quoting."""

import math
from decimal import Decimal

import pytest

from tallyframe.operators import cleaning, profiling, statistics
from tallyframe.operators.imputation import impute_group_median
from tests.compare import assert_rows_equal
from tests.odd_tables import COMPOSED, DECOMPOSED

NAN = math.nan
COLUMN_NAMES = ["Customer ID", "a.b", "tick`s", "position"]


@pytest.fixture
def awkward(table):
    return table(
        "`Customer ID` double, `a.b` string, `tick``s` boolean, position decimal(5,1)",
        [
            (NAN, "-", True, Decimal(-99)),
            (NAN, "null", None, None),
            (0.0, "", None, None),
            (-0.0, None, None, Decimal(1)),
            (None, None, None, Decimal(1)),
        ],
    )


def test_null_profile_counts_only_sql_nulls(awkward):
    assert profiling.null_profile(awkward).first().asDict() == dict(
        zip(COLUMN_NAMES, [1, 2, 4, 2])
    )


def test_cardinality_counts_nans_and_signed_zeros_once_each(awkward):
    assert profiling.cardinality_profile(awkward).first().asDict() == dict(
        zip(COLUMN_NAMES, [2, 3, 1, 2])
    )
    estimates = profiling.approx_cardinality_profile(awkward)
    assert_rows_equal(estimates, zip(COLUMN_NAMES, [4, 3, 1, 3], [2, 3, 1, 2]))


def test_column_profile(awkward):
    stats = [(1, 2, 2, 0.4), (2, 3, 1, 0.2), (4, 1, 1, 0.2), (2, 2, 2, 0.4)]
    assert_rows_equal(
        profiling.column_profile(awkward),
        [(n, *s) for n, s in zip(COLUMN_NAMES, stats)],
    )


def test_missing_value_profile(awkward):
    expected = [
        ("Customer ID", 1, 2, 0, 0, 0, 0.6),
        ("a.b", 2, 0, 0, 1, 1, 0.8),
        ("tick`s", 4, 0, 0, 0, 0, 0.8),
        ("position", 2, 0, 1, 0, 0, 0.6),
    ]
    assert_rows_equal(profiling.missing_value_profile(awkward), expected)


def test_fill_missing_fills_only_numeric_columns_and_preserves_types(awkward):
    filled = cleaning.fill_missing(awkward)
    assert filled.dtypes == awkward.dtypes
    assert tuple(filled.collect()[1]) == (0.0, "null", None, 0)
    assert_rows_equal(cleaning.fill_missing(filled), filled)


def test_normalize_missing_skips_excluded_columns(awkward):
    assert tuple(cleaning.normalize_missing(awkward).first()) == (
        None,
        None,
        True,
        None,
    )
    assert (
        cleaning.normalize_missing(awkward, keep=["position"]).first().position == -99
    )


def test_drop_missing_treats_placeholders_as_values(awkward):
    assert_rows_equal(
        cleaning.drop_missing(awkward, ["Customer ID", "a.b"]), [(0.0, "", None, None)]
    )


def test_sentinel_affects_statistics_unless_excluded(table):
    df = table("x double", [-99.0, 1.0, 2.0, None, NAN])
    assert statistics.summary_stats(df, "x").first().mean_x == -32
    assert statistics.summary_stats(df, "x", exclude=-99).first().mean_x == 1.5
    assert_rows_equal(cleaning.exclude_sentinel(df, "x"), [(1.0,), (2.0,)])


def test_statistics_by_dimensions_of_different_types(table):
    df = table("`a.b` string, n int, `the x` double", [("a", 1, 2.0), (None, 1, 4.0)])
    expected = [
        ("a.b", "a", 1, 2.0, 2.0, 2.0, 2.0, None),
        ("a.b", None, 1, 4.0, 4.0, 4.0, 4.0, None),
        ("n", "1", 2, 2.0, 4.0, 3.0, 6.0, math.sqrt(2)),
    ]
    assert_rows_equal(
        statistics.stats_by_dimension(df, ["a.b", "n"], "the x"), expected
    )


def test_imputation_falls_back_to_global_median(table):
    rows = [("a", 1.0), ("a", 9.0), ("a", None), (None, 5.0), (None, -99.0), ("b", NAN)]
    imputed = impute_group_median(table("g string, x double", rows), "x", by="g")
    observed = [("a", 1.0, "own"), ("a", 9.0, "own"), (None, 5.0, "own")]
    assert_rows_equal(
        imputed.drop("x"),
        [*observed, ("a", 1.0, "g"), (None, 5.0, "g"), ("b", 5.0, "overall")],
    )


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(table):
    values = [COMPOSED, COMPOSED, DECOMPOSED, f" {COMPOSED.upper()} ", "Cote", None]
    variants = profiling.find_spelling_variants(table("x string", values), ["x"])
    assert_rows_equal(variants, [("x", value, 1, COMPOSED) for value in values[2:4]])
