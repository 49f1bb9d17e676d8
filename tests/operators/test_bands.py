"""Tests for band labelling and bucketing by per-key cut points."""

import math

from tallyframe.operators import bands
from tallyframe.register.features import WEIGHT_BANDS
from tests.compare import assert_rows_equal


def test_weight_bands_include_lower_bound_and_leave_gaps_unlabelled(table):
    expected_labels = {
        -99.0: "NA",
        0.0: None,
        0.001: "0-50 Lbs",
        50.0: "51-100 Lbs",
        1000.0: None,
    }
    labelled_df = bands.label_bands(
        table("x double", expected_labels), "x", WEIGHT_BANDS
    )
    assert_rows_equal(labelled_df.select("x", "band"), expected_labels.items())


def test_handles_unbounded_duplicate_and_invalid_bands_without_triggering_a_job(
    spark, table
):
    band_specs = [
        (-math.inf, 1, "a"),
        (0, math.inf, None),
        (0, math.inf, None),
        (5, 2, "x"),
    ]
    df = table("x double", [-math.inf, 0.5, math.inf, math.nan, None])
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    labelled_df = bands.label_bands(
        df, "x", [*band_specs, (None, 1, "x"), (0, math.nan, "x")]
    )
    assert max(get_job_ids(), default=-1) == last_job_id
    unmatched_rows = [(x, None, None, None) for x in (math.inf, math.nan, None)]
    matched_rows = [
        (0.5, float(lower), float(upper), label)
        for lower, upper, label in band_specs[:3]
    ]
    assert_rows_equal(
        labelled_df, [(-math.inf, -math.inf, 1.0, "a"), *matched_rows, *unmatched_rows]
    )
    assert bands.label_bands(df, "x", []).count() == 5


def test_band_counts_with_custom_bands_and_fill_value(table):
    df = table("`a.b` int", [1, 5, 20, None])
    counts_df = bands.band_counts(
        df, "a.b", [(0, 6, "low"), (5, 10, "high")], "the.band", fill=7
    )
    expected_raw = [("raw", None, 2), ("raw", "high", 1), ("raw", "low", 2)]
    expected_filled = [("filled", None, 1), ("filled", "high", 2), ("filled", "low", 2)]
    assert [tuple(row) for row in counts_df.collect()] == expected_filled + expected_raw


def test_bucketize_by_key_requires_json_array_of_numbers(table):
    cuts_df = table(
        "k int, cuts string", [(1, "[1, 2.5, 4]"), (2, "(1, 2)"), (3, "[]")]
    )
    df = table("k int, x int", [(k, 3) for k in (1, 2, 3, 4, None)])
    buckets_df = bands.bucketize_by_key(df, "x", cuts_df, "k").drop("x")
    assert_rows_equal(buckets_df, [(1, 2), (2, None), (3, 0), (4, None), (None, None)])
