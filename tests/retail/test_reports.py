"""Tests for retail reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyframe.plans.inputs import load_sales
from tallyframe.retail import baskets, customers, growth, monitoring
from tallyframe.retail.lines import prepare_sales
from tests.compare import assert_rows_equal

TODAY = date(2011, 12, 10)


@pytest.fixture
def sales(table):
    """Return a factory that builds sales from (invoice, country, customer, days_ago, amount) rows."""

    def make_sales(rows):
        end_of_day = datetime(2011, 12, 10, 23, 59)
        lines = [
            (
                invoice,
                country,
                customer,
                end_of_day - timedelta(days=days_ago),
                1,
                float(amount),
            )
            for invoice, country, customer, days_ago, amount in rows
        ]
        schema = "invoice string, country string, customer_id bigint, invoice_date timestamp_ntz"
        return prepare_sales(table(f"{schema}, quantity int, price double", lines))

    return make_sales


def test_basket_size_supports_string_dates_and_decimal_prices(table):
    amounts = [("A", 2, 5), ("A", 1, 10), ("B", 1, 40), ("CB", -1, 40)]
    lines = table(
        "invoice string, quantity int, price decimal(9,3), invoice_date string, "
        "customer_id int, shop string",
        [
            (invoice, qty, Decimal(price), "12/31/2010 23:59", 1, "X")
            for invoice, qty, price in amounts
        ],
    )
    assert_rows_equal(
        baskets.basket_size(prepare_sales(lines), 2010, by="shop"), [("X", 60, 2, 30)]
    )


def test_growth_requires_non_null_country_in_both_periods(sales):
    both_periods = [
        ("1", "X", 1, 184, 50),
        ("2", "X", 1, 365, 50),
        ("3", "X", 1, 183, 150),
    ]
    one_period = [("4", "Y", 1, 0, 9), ("5", "Y", 1, 366, 9)]
    null_country = [("6", None, 1, 0, 9), ("7", None, 1, 200, 9)]
    result = growth.period_growth(
        sales(both_periods + one_period + null_country), TODAY
    )
    assert_rows_equal(result, [("X", 100.0, 2, 50.0, 150.0, 1, 150.0, 0.5, 2.0)])


@pytest.mark.parametrize(
    "rates, leaders",
    [
        ({"A": (2, 2), "B": (2, 1), "C": (1, 2)}, {"A": True}),
        ({"A": (0.3, 2), "B": (0.1 + 0.2, 2), "C": (0, 0)}, {"A": True, "B": True}),
        (
            {"A": (3, 1), "B": (2, 2), "C": (1, 3), "D": (1, 2)},
            dict.fromkeys("ABC", False),
        ),
    ],
)
def test_growth_leaders_are_pareto_optimal(table, rates, leaders):
    rows = [(country, float(s), float(b)) for country, (s, b) in rates.items()]
    report = table(
        "country string, sales_growth double, basket_size_growth double", rows
    )
    assert_rows_equal(
        growth.growth_leaders(report).select("country", "leads_both"), leaders.items()
    )


def test_monitoring_window_boundaries_and_inactive_countries(sales):
    rows = [("1", "X", 1, 6, 1), ("2", "X", 1, 7, 10), ("2", "X", 2, -1, 100)]
    report = monitoring.monitoring_report(sales([*rows, ("3", "Y", 3, 400, 5)]), TODAY)
    expected = [("X", 1, 1, 1, 1, 1.0, 11.0, 11.0, 11.0, 1, 2, 2, 2), ("Y", *[0] * 12)]
    assert [tuple(row) for row in report.collect()] == expected


@pytest.mark.parametrize(
    "as_of", [date(2010, 12, 29), date(2011, 1, 5), date(2011, 1, 19)]
)
def test_history_and_summaries_match_report_across_year_boundary(spark, odd_dir, as_of):
    sales_df = load_sales(spark, odd_dir)
    weeks = (1, 3)
    report = monitoring.monitoring_report(sales_df, as_of, weeks)
    history = monitoring.monitoring_history(
        sales_df, date(2010, 12, 29), date(2011, 1, 20), weeks
    )
    assert_rows_equal(history.filter(col("as_of") == as_of).drop("as_of"), report)
    summaries = monitoring.daily_summaries(sales_df)
    assert_rows_equal(
        monitoring.approx_monitoring_report(summaries, as_of, weeks), report
    )


def test_customer_recency_is_computed_per_country(sales):
    recency = customers.customer_recency(
        sales([("1", "X", 7, 3, 1), ("2", "Y", 7, -1, 1)]), TODAY
    )
    assert_rows_equal(recency.select("country", "recency"), [("X", 3), ("Y", -1)])


def test_recency_history_carries_earlier_purchases_forward(sales):
    rows = [
        ("1", "X", 1, 100, 1),
        ("2", "X", 1, 20, 1),
        ("3", "X", 2, 50, 1),
        ("4", "X", 3, 0, 1),
    ]
    history = customers.recency_history(
        sales(rows), date(2011, 10, 31), date(2011, 11, 30)
    )
    assert_rows_equal(
        history,
        [(date(2011, 10, 31), "X", 2, 35.0), (date(2011, 11, 30), "X", 2, 25.0)],
    )


def test_customer_is_overdue_after_twice_the_typical_visit_interval(sales):
    visits = {1: [30, 20, 20], 2: [31, 21], 3: [300]}
    rows = [
        ("1", "X", customer, days_ago, 1)
        for customer, days in visits.items()
        for days_ago in days
    ]
    assert_rows_equal(
        customers.visit_intervals(sales(rows), TODAY), [("X", 3, 2, 10.0, 1)]
    )


@pytest.mark.parametrize(
    "history", [customers.recency_history, monitoring.monitoring_history]
)
def test_history_rejects_start_date_after_end_date(sales, history):
    with pytest.raises(ValueError, match="lies after the last"):
        history(sales([]), TODAY, TODAY - timedelta(days=1))


def test_growth_ranking_sorts_by_selected_metric(sales):
    previous = [("1", "more", 1, 300, 10), ("2", "bigger", 2, 300, 10)]
    current = [
        ("3", "more", 1, 0, 15),
        ("4", "more", 1, 0, 15),
        ("5", "bigger", 2, 0, 20),
    ]
    rates = growth.period_growth(sales(previous + current), TODAY)
    assert growth.growth_ranking(rates).first().country == "more"
    assert (
        growth.growth_ranking(rates, metric="basket_size").first().country == "bigger"
    )
    with pytest.raises(ValueError, match="metric must be"):
        growth.growth_ranking(rates, metric="invoices")


def test_prepare_sales_supports_custom_column_mapping(table):
    schema = (
        "No string, Quantity int, `Unit.Price` double, price string, `Customer ID` int"
    )
    rows = [
        ("1", 2, 1.5, "list", 7, "3/7/2010 9:05", "X"),
        ("2", 2, 1.5, "list", None, None, "X"),
    ]
    lines = table(f"{schema}, InvoiceDate string, Country string", rows)
    column_mapping = {
        "invoice": "No",
        "price": "Unit.Price",
        "customer_id": "Customer ID",
        "invoice_date": "InvoiceDate",
        "country": "Country",
    }
    report = baskets.basket_size(prepare_sales(lines, columns=column_mapping), 2010)
    assert_rows_equal(report, [("X", 3.0, 1, 3.0)])
