"""Tests that conditional and per-period totals match naive, more expensive implementations."""

from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, month, when

from tallyframe.operators.conditional import conditional_totals
from tallyframe.operators.periods import totals_by_period
from tests.compare import assert_rows_equal
from tests.strategies import few_examples

SCHEMA = "shop string, visitor int, receipt string, day date, amount int"
MEASURES = {
    "sums": {"spent": "amount"},
    "distinct": {"people": "visitor", "bills": "receipt"},
}

days = st.sampled_from(
    [None, *(date(2020, 2, 26) + timedelta(days=n) for n in range(7))]
)
visits = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["x", "y", "", None]),
        days,
        st.sampled_from([-4, 1, 2, 9, None]),
    ),
    min_size=20,
)


@few_examples
@given(rows=visits)
def test_conditional_totals_supports_overlapping_conditions(table, rows):
    df = table(SCHEMA, rows)
    conditions = {
        "large": col("amount") > 1,
        "march": month("day") == 3,
        "never": col("amount") > 100,
    }

    def build_conditional_aggs(agg_func, measure, source_col):
        return [
            agg_func(when(condition, col(source_col))).alias(f"{measure}_{label}")
            for label, condition in conditions.items()
        ]

    expected = df.groupBy("shop").agg(
        *build_conditional_aggs(F.sum, "spent", "amount"),
        *build_conditional_aggs(count_distinct, "people", "visitor"),
        *build_conditional_aggs(count_distinct, "bills", "receipt"),
    )
    assert_rows_equal(
        conditional_totals(df, ["shop"], conditions, **MEASURES), expected
    )


@few_examples
@given(rows=visits, bounds=st.lists(st.tuples(days, days), min_size=8))
def test_totals_by_period_supports_overlapping_periods(table, rows, bounds):
    df = table(SCHEMA, rows)
    period_rows = [
        (period_id, *date_range) for period_id, date_range in enumerate(bounds)
    ]
    periods = table("period int, start_date date, end_date date", period_rows)
    expected = (
        df.join(periods, expr("day BETWEEN start_date AND end_date"))
        .groupBy("period", "shop")
        .agg(
            F.sum("amount").alias("spent"),
            count_distinct("visitor").alias("people"),
            count_distinct("receipt").alias("bills"),
        )
    )
    assert_rows_equal(
        totals_by_period(df, periods, ["shop"], "day", **MEASURES), expected
    )
