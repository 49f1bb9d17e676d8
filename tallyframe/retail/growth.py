"""Period-over-period growth in sales and basket size."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    rank,
    try_divide,
    when,
)

from tallyframe.functions.dates import Period, comparison_periods
from tallyframe.functions.numeric import growth_rate
from tallyframe.retail.baskets import basket_metrics
from tallyframe.retail.lines import MONEY_DECIMALS, filter_by_period

# Rates are rounded to this many decimals for ranking, so floating-point noise cannot break ties.
RATE_DECIMALS = 9
GROWTH_METRICS = ("sales", "basket_size")

_METRIC_COLUMNS = {
    "sales": "total_sales",
    "invoices": "total_invoices",
    "basket_size": "basket_size",
}


def period_growth(
    sales: DataFrame, as_of: date, months: int = 6, by: str = "country"
) -> DataFrame:
    """Compare the last `months` months with the preceding period in a single pass.

    Returns the `previous_` and `current_` sales, invoices and basket size, and `sales_growth` and
    `basket_size_growth` as fractions. Only non-null groups with sales in both periods appear.
    """
    previous, current = comparison_periods(as_of, months)
    period_sales = filter_by_period(sales, Period(previous.start, current.end))
    flagged_sales = period_sales.withColumn(
        "is_current", current.contains(col("invoice_day"))
    )
    is_current = col("is_current")
    pivot_exprs = [
        F.max(when(in_period, col(source_col))).alias(f"{prefix}_{metric}")
        for prefix, in_period in {
            "previous": ~is_current,
            "current": is_current,
        }.items()
        for metric, source_col in _METRIC_COLUMNS.items()
    ]
    rates = {
        f"{metric}_growth": growth_rate(
            col(f"current_{metric}"), col(f"previous_{metric}")
        )
        for metric in GROWTH_METRICS
    }
    return (
        basket_metrics(flagged_sales.filter(col(by).isNotNull()), [by, "is_current"])
        .groupBy(by)
        .agg(*pivot_exprs)
        .filter("previous_sales > 0 AND current_sales IS NOT NULL")
        .withColumns(rates)
    )


def growth_ranking(
    growth: DataFrame, by: str = "country", metric: str = "sales"
) -> DataFrame:
    """Rank the groups from `period_growth` by each growth rate, descending; ties share a rank.

    Rows are sorted by their rank for `metric`, which is `sales` or `basket_size`.
    The unpartitioned windows run on the aggregated report, which has only one row per group.
    """
    if metric not in GROWTH_METRICS:
        raise ValueError(f"metric must be one of {GROWTH_METRICS}, got {metric!r}")
    ranks = {
        f"{name}_rank": rank().over(
            Window.orderBy(F.round(f"{name}_growth", RATE_DECIMALS).desc())
        )
        for name in GROWTH_METRICS
    }
    rates = growth.select(by, "sales_growth", "basket_size_growth")
    return rates.withColumns(ranks).orderBy(f"{metric}_rank", by)


def growth_leaders(growth: DataFrame, by: str = "country") -> DataFrame:
    """Return the groups on the Pareto frontier of sales growth and basket size growth.

    A group is dominated if another is at least as high on both rates and higher on one.
    `leads_both` flags groups that rank first on both. A running minimum of the basket size rank,
    ordered by sales rank, avoids pairwise comparisons.
    """
    sales_window = Window.orderBy("sales_rank")
    min_rank = F.min("basket_size_rank")
    ranked = growth_ranking(growth, by).withColumns(
        {
            "best_ahead": min_rank.over(
                sales_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "best_with_ties": min_rank.over(sales_window),
        }
    )
    pareto_frontier = ranked.filter(
        "basket_size_rank = best_with_ties AND coalesce(basket_size_rank < best_ahead, true)"
    )
    leads_both = expr("sales_rank = 1 AND basket_size_rank = 1").alias("leads_both")
    return pareto_frontier.select(by, "sales_growth", "basket_size_growth", leads_both)


def growth_drivers(
    sales: DataFrame, as_of: date, months: int = 6, by: str = "country"
) -> DataFrame:
    """Attribute each group's sales growth to `new`, `regained`, `retained` and `lost` customers.

    A regained customer bought before the previous period, but not during it. Returns the
    `customer_count`, sales in both periods and `growth_contribution` per `status`. A group's
    contributions sum to its growth rate, and are null if it had no previous sales.
    """
    previous, current = comparison_periods(as_of, months)
    day = col("invoice_day")
    amount = col("total_amount")
    periods = {"previous_sales": previous, "current_sales": current}
    customers = (
        sales.filter(day <= current.end)
        .groupBy(by, "customer_id")
        .agg(
            *(
                F.sum(when(periods[name].contains(day), amount)).alias(name)
                for name in periods
            ),
            (F.min(day) < previous.start).alias("bought_earlier"),
        )
        .dropna("all", subset=list(periods))
    )
    status = expr("""
        CASE WHEN current_sales IS NULL THEN 'lost'
             WHEN previous_sales IS NOT NULL THEN 'retained'
             WHEN bought_earlier THEN 'regained'
             ELSE 'new' END
    """)
    totals = customers.groupBy(by, status.alias("status")).agg(
        count("*").alias("customer_count"),
        *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in periods),
    )
    sales_delta = F.round(col("current_sales") - col("previous_sales"), MONEY_DECIMALS)
    previous_total = F.sum("previous_sales").over(Window.partitionBy(by))
    return totals.withColumn(
        "growth_contribution", try_divide(sales_delta, previous_total)
    )
