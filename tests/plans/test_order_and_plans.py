"""Tests for row order and physical plans, which unordered row comparisons do not cover."""

import re

import pytest

from tallyframe.plans.catalog import all_queries, get_reference_sql
from tests.compare import connect_duckdb, get_physical_plan

QUERIES = all_queries()


def count_nodes(plan, node):
    return len(re.findall(rf"^\(\d+\) {node}", plan, re.MULTILINE))


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "name, sort_column",
    [
        ("basket_size_by_country", "basket_size"),
        ("monitoring_report", "sales_ytd"),
        ("average_recency", "avg_days_since_last_visit"),
        ("top_invoices", "place"),
        ("stored_sales_report_run", "place"),
        ("sorted_lines", "row_no"),
        ("weight_band_counts", "weight_grp"),
    ],
)
def test_row_order_matches_reference_sql(spark, odd_dir, name, sort_column):
    rows = QUERIES[name](spark, odd_dir).collect()
    with connect_duckdb(odd_dir) as connection:
        expected = connection.sql(get_reference_sql(QUERIES[name]))
        column_index = expected.columns.index(sort_column)
        expected_values = [row[column_index] for row in expected.fetchall()]
    assert [row[sort_column] for row in rows] == pytest.approx(expected_values)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_transactions", 0),
        ("suspect_lines", 0),
        ("quantity_buckets", 0),
        ("hero_feature_run", 0),
        ("weight_percentile_score", 0),
        ("retail_outlier_lines", 0),
        ("cleaning_audit", 1),
        ("weight_stats_by_group", 1),
        ("invoice_column_profile", 2),
        ("half_year_growth", 3),
        ("monitoring_report", 3),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert count_nodes(plan, "Scan parquet") == 1
    assert count_nodes(plan, "Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["weight_summary", "iqr_fences", "retail_outlier_fences"]
)
def test_statistics_reuse_value_counts_without_rescanning(spark, odd_dir, name):
    assert (
        count_nodes(get_physical_plan(QUERIES[name](spark, odd_dir)), "Scan parquet")
        == 0
    )


def test_year_and_cleaning_filters_are_pushed_down(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(QUERIES["basket_size_by_country"](spark, sample_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert "GreaterThanOrEqual(invoice_date,2010-01-01" in pushed_filters
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "GreaterThan(price,0.0)" in pushed_filters
    )
    assert "description" not in re.search(r"ReadSchema: .*", plan)[0]


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["top_invoices"](spark, sample_dir)
    )
    per_country_plan = get_physical_plan(
        QUERIES["top_customers_by_basket"](spark, sample_dir)
    )
    assert "row_number(), 20, Partial" in per_country_plan


def test_each_python_udf_runs_once_per_row(spark, sample_dir):
    plan = get_physical_plan(QUERIES["custom_multi_column_function"](spark, sample_dir))
    assert plan.count("call_per_row(") == 2
