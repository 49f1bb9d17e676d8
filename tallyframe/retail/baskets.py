"""Basket size (sales per distinct invoice) and invoice value metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    regr_intercept,
    regr_slope,
    trunc,
    try_divide,
    when,
)

from tallyframe.functions.dates import Period, calendar_year
from tallyframe.functions.numeric import growth_rate
from tallyframe.operators.joins import range_join
from tallyframe.operators.ordering import top_k, top_k_per_group
from tallyframe.operators.periods import totals_by_period
from tallyframe.operators.quantiles import grouped_quantiles
from tallyframe.retail.lines import MONEY_DECIMALS, filter_by_period, rounded_sales


def with_basket_size(totals: DataFrame) -> DataFrame:
    """Add `basket_size`, computed as `total_sales` divided by `total_invoices`."""
    return totals.withColumn("basket_size", try_divide("total_sales", "total_invoices"))


def basket_metrics(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `total_sales`, `total_invoices` and `basket_size` grouped by `keys`.

    Spark distributes the distinct count by invoice, so a skewed group is not a bottleneck.
    """
    totals = sales.groupBy(*keys).agg(
        F.sum("total_amount").alias("total_sales"),
        count_distinct("invoice").alias("total_invoices"),
    )
    return with_basket_size(totals)


def period_metrics(sales: DataFrame, period: Period, by: str = "country") -> DataFrame:
    """Compute basket metrics for each group with sales in `period`."""
    return basket_metrics(filter_by_period(sales, period), [by])


def basket_size(sales: DataFrame, year: int, by: str = "country") -> DataFrame:
    """Compute basket metrics per group for a calendar year, sorted by basket size descending."""
    return period_metrics(sales, calendar_year(year), by).orderBy(
        desc("basket_size"), by
    )


def metrics_by_period(
    sales: DataFrame, periods: DataFrame, by: str = "country"
) -> DataFrame:
    """Compute basket metrics per group for each row of `periods`. Periods may overlap."""
    totals = totals_by_period(
        sales,
        periods,
        by=[by],
        day="invoice_day",
        sums={"total_sales": "total_amount"},
        distinct={"total_invoices": "invoice"},
    )
    return with_basket_size(totals)


def monthly_basket_size(sales: DataFrame, by: str = "country") -> DataFrame:
    """Compute basket metrics per group and calendar month, with month-over-month growth."""
    window = Window.partitionBy(by).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    previous_size = when(is_consecutive, lag("basket_size").over(window))
    growth = growth_rate(col("basket_size"), col("previous_basket_size"))
    return (
        _monthly_basket_metrics(sales, by)
        .withColumn("previous_basket_size", previous_size)
        .withColumn("basket_size_growth", growth)
    )


def basket_size_trend(sales: DataFrame, origin: date, by: str = "country") -> DataFrame:
    """Fit a least squares linear trend to each group's monthly basket sizes.

    `slope` is the change per month and `intercept` is the fitted value in the month of `origin`.
    Both are null for a group with a single month.
    """
    month_index = expr(
        f"12 * (year(month_start) - {origin.year}) + month(month_start) - {origin.month}"
    )
    return (
        _monthly_basket_metrics(sales, by)
        .groupBy(by)
        .agg(
            count("*").alias("month_count"),
            avg("basket_size").alias("mean_basket_size"),
            regr_slope("basket_size", month_index).alias("slope"),
            regr_intercept("basket_size", month_index).alias("intercept"),
        )
    )


def basket_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99), by: str = "country"
) -> DataFrame:
    """Compute exact invoice value percentiles per group, as columns `p25`, `p50` and so on."""
    baskets = invoice_values(sales, within=[by])
    probabilities = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    quantiles = grouped_quantiles(baskets, "invoice_value", [by], probabilities)
    return quantiles.withColumnRenamed("value_count", "total_invoices")


def invoice_values(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute `invoice_value` and `line_count`, grouped by invoice and any `within` columns."""
    return sales.groupBy(*within, "invoice").agg(
        rounded_sales().alias("invoice_value"), count("*").alias("line_count")
    )


def top_invoices(sales: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` invoices by value, breaking ties by lowest invoice number."""
    return top_k(invoice_values(sales), [desc("invoice_value"), "invoice"], k)


def top_customers_by_basket(
    sales: DataFrame, k: int = 20, by: str = "country"
) -> DataFrame:
    """Return the top `k` customers per group by basket size, breaking ties by lowest ID."""
    totals = basket_metrics(sales, [by, "customer_id"])
    customers = with_basket_size(
        totals.withColumn("total_sales", F.round("total_sales", MONEY_DECIMALS))
    )
    ranked = top_k_per_group(customers, [by], [desc("basket_size"), "customer_id"], k)
    return ranked.select(
        by, "place", "customer_id", "total_sales", "total_invoices", "basket_size"
    )


def sales_by_price_band(
    sales: DataFrame, bands: DataFrame, by: str = "country"
) -> DataFrame:
    """Aggregate lines, sales and invoices per group and `band`, matching on `b <= price < t`.

    A line is counted in every matching band, or under a null band if none matches.
    """
    return (
        range_join(sales, "price", bands.select("b", "t", "band"), "b", "t")
        .groupBy(by, "band")
        .agg(
            count("*").alias("line_count"),
            F.sum("total_amount").alias("total_sales"),
            count_distinct("invoice").alias("total_invoices"),
        )
    )


def _monthly_basket_metrics(sales: DataFrame, by: str) -> DataFrame:
    dated_sales = sales.filter(col("invoice_day").isNotNull())
    sales_with_month = dated_sales.withColumn(
        "month_start", trunc("invoice_day", "month")
    )
    return basket_metrics(sales_with_month, [by, "month_start"])
