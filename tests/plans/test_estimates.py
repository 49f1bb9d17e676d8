"""Tests the guarantees of approximate and nondeterministic queries against brute-force results."""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from tallyframe.plans.customers import CUSTOMER_RFM_SCORES_SQL, customer_segments
from tallyframe.plans.inputs import INVOICES_CTE, SALES_CTE
from tallyframe.plans.invoice_lines import approx_cardinality_profile, preview_lines
from tallyframe.plans.monitoring import MONITORING_REPORT_SQL, approx_monitoring_report
from tallyframe.plans.sales_distributions import (
    LINE_MEASURES,
    QUARTILES_AND_TAILS,
    approx_percentile_rank,
    approx_quantiles,
)
from tallyframe.plans.streams import stream_approx_monitoring_report
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS
from tests.compare import connect_duckdb


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    """Yield a function that runs SQL on the same tables in DuckDB and returns the rows."""
    with connect_duckdb(data_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def is_close_count(estimate, expected):
    return abs(estimate - expected) <= max(0.05 * expected, 2) and (estimate == 0) == (
        expected == 0
    )


def test_preview_returns_subset_of_source_rows(spark, data_dir, exact):
    preview_rows = preview_lines(spark, data_dir).collect()
    invoices = ", ".join(["NULL", *(f"'{row.invoice}'" for row in preview_rows)])
    candidates = exact(f"SELECT * FROM invoice_lines WHERE invoice IN ({invoices})")
    assert len(preview_rows) == min(
        20, exact("SELECT count(*) FROM invoice_lines")[0][0]
    )
    assert Counter(repr(tuple(row)) for row in preview_rows) <= Counter(
        map(repr, candidates)
    )


def test_cardinality_estimates(spark, data_dir, exact):
    profile = approx_cardinality_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(INVOICE_LINE_COLUMNS)
    for name, value_count, estimate in profile:
        [(non_null_count, distinct_count)] = exact(
            f"SELECT count({name}), count(DISTINCT {name}) FROM invoice_lines"
        )
        assert value_count == non_null_count
        assert is_close_count(estimate, distinct_count)


@pytest.mark.parametrize(
    "query", [approx_monitoring_report, stream_approx_monitoring_report]
)
def test_monitoring_estimates(spark, data_dir, exact, query):
    report = query(spark, data_dir)
    estimates = {country: metrics for country, *metrics in report.collect()}
    reference = {country: metrics for country, *metrics in exact(MONITORING_REPORT_SQL)}
    assert estimates.keys() == reference.keys()
    for country, metrics in estimates.items():
        for name, estimate, expected in zip(
            report.columns[1:], metrics, reference[country], strict=True
        ):
            if name.startswith("sales"):
                assert estimate == pytest.approx(expected, rel=1e-9)
            else:
                assert is_close_count(estimate, expected)


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, data_dir, exact
):
    rows = approx_quantiles(spark, data_dir).collect()
    for measure in LINE_MEASURES:
        values = [
            v
            for (v,) in exact(
                f"WITH {SALES_CTE} SELECT {measure} FROM sales ORDER BY 1"
            )
        ]
        estimates = sorted(row for row in rows if row.column_name == measure)
        assert [row.pct for row in estimates] == (
            list(QUARTILES_AND_TAILS) if values else []
        )
        assert [row.quantile for row in estimates] == sorted(
            row.quantile for row in estimates
        )
        for row in estimates:
            rank = -(-row.pct * len(values) // 100)
            tolerance = -(-len(values) // 1000)
            assert row.value_count == len(values)
            assert (
                row.quantile in values[max(rank - tolerance, 1) - 1 : rank + tolerance]
            )


def test_approx_percentile_rank_is_within_one_of_exact(spark, data_dir, exact):
    rows = approx_percentile_rank(spark, data_dir).collect()
    expected = dict(
        exact(f"WITH {INVOICES_CTE} SELECT invoice, invoice_value FROM invoices")
    )
    assert sorted((row.invoice, row.invoice_value) for row in rows) == sorted(
        expected.items()
    )
    values = sorted(expected.values())
    for row in rows:
        assert (
            abs(
                row.ranking
                - 100 * bisect_left(values, row.invoice_value) // len(values)
            )
            <= 1
        )
        assert 0 <= row.ranking <= 99 and row.score == 100 - row.ranking
    value_ranks = sorted({(row.invoice_value, row.ranking) for row in rows})
    assert len(value_ranks) == len(set(values))
    assert [ranking for _, ranking in value_ranks] == sorted(
        ranking for _, ranking in value_ranks
    )


def test_segments_converge_and_fit_no_worse_than_recency_baseline(
    spark, data_dir, exact
):
    rows = customer_segments(spark, data_dir).collect()
    rows.sort(key=lambda row: (row.recency, row.customer_id))
    expected = exact(f"FROM ({CUSTOMER_RFM_SCORES_SQL}) ORDER BY recency, customer_id")
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.basket_size for row in rows] == pytest.approx(
        [r[3] / r[2] for r in expected]
    )
    if not rows:
        return

    points = np.array(
        [(r.recency, np.log(r.total_invoices), np.log(r.basket_size)) for r in rows]
    )
    points /= points.std(axis=0, ddof=1)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    clusters = [points[segments == segment] for segment in range(4)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))
