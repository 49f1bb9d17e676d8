"""Customer analytics: recency, frequency, monetary value, retention and segmentation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    log,
    months_between,
    sequence,
    trunc,
    try_divide,
    unix_date,
)

from tallyframe.functions.dates import last_of_month
from tallyframe.operators.binning import bucketize
from tallyframe.operators.clustering import refine_clusters
from tallyframe.operators.ordering import number_rows
from tallyframe.operators.quantiles import equal_frequency_cuts
from tallyframe.operators.scaling import fit_scalers
from tallyframe.retail.baskets import with_basket_size
from tallyframe.retail.lines import MONEY_DECIMALS
from tallyframe.storage.scratch import cached, checkpoint


def last_purchases(sales: DataFrame, by: str = "country") -> DataFrame:
    """Return the `last_purchase_date` per customer and group. Supports streaming input."""
    return sales.groupBy("customer_id", by).agg(
        F.max("invoice_day").alias("last_purchase_date")
    )


def with_recency(purchases: DataFrame, as_of: date) -> DataFrame:
    """Add `recency`, the days from the last purchase to `as_of` (negative if after `as_of`)."""
    return purchases.withColumn("recency", datediff(lit(as_of), "last_purchase_date"))


def customer_recency(sales: DataFrame, as_of: date, by: str = "country") -> DataFrame:
    """Return the last purchase date and recency per customer and group."""
    return with_recency(last_purchases(sales, by), as_of)


def average_recency(sales: DataFrame, as_of: date, by: str = "country") -> DataFrame:
    """Return the mean customer recency per group, in ascending order."""
    return (
        customer_recency(sales, as_of, by)
        .groupBy(by)
        .agg(avg("recency").alias("avg_days_since_last_visit"))
        .orderBy("avg_days_since_last_visit", by)
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Returns `cohort_month`, `months_since`, `cohort_size`, `active_customers`, `retention` and
    `total_sales`. Lines are pre-aggregated by customer and month, so window partitions stay small
    even when the data is skewed toward one customer. Lines with a null date are excluded.
    """
    month = trunc("invoice_day", "month").alias("month")
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales.dropna(subset="invoice_day")
        .groupBy("customer_id", month)
        .agg(F.sum("total_amount").alias("total_sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            *("cohort_month", "months_since", "cohort_size", "active_customers"),
            "active_customers / cohort_size AS retention",
            "total_sales",
        )
    )


def recency_history(
    sales: DataFrame, first: date, last: date, by: str = "country"
) -> DataFrame:
    """Return customer count and mean recency per group at each month end from `first` to `last`.

    A customer's last purchase in a month remains valid until their next active month. Customers
    with the same validity range are pre-aggregated, so only the aggregates are exploded into one
    row per month of the range.
    """
    if first > last:
        raise ValueError(f"the first report date {first} lies after the last, {last}")
    first_month = lit(first.replace(day=1))
    last_month = lit(last.replace(day=1))
    monthly = (
        sales.filter(col("invoice_day") <= last_of_month(last))
        .withColumn("month", greatest(trunc("invoice_day", "month"), first_month))
        .groupBy(by, "customer_id", "month")
        .agg(F.max(unix_date("invoice_day")).alias("last_day"))
    )
    next_month = lead("month").over(
        Window.partitionBy(by, "customer_id").orderBy("month")
    )
    validity_ranges = (
        monthly.withColumn("until", coalesce(add_months(next_month, -1), last_month))
        .groupBy(by, "month", "until")
        .agg(count("*").alias("customers"), F.sum("last_day").alias("last_days"))
    )
    report_month = explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
    total_recency = expr("customers * unix_date(as_of) - last_days")
    return (
        validity_ranges.withColumn("report_month", report_month)
        .withColumn("as_of", last_day("report_month"))
        .groupBy("as_of", by)
        .agg(
            F.sum("customers").alias("customer_count"),
            (F.sum(total_recency) / F.sum("customers")).alias(
                "avg_days_since_last_visit"
            ),
        )
    )


def visit_intervals(sales: DataFrame, as_of: date, by: str = "country") -> DataFrame:
    """Compute the mean purchase interval and the number of overdue customers per group.

    A customer's interval is the mean number of days between distinct purchase dates up to `as_of`,
    so only `returning_customers` have one. They are overdue once recency exceeds twice that value.
    """
    day = col("invoice_day")
    interval = try_divide(datediff(F.max(day), F.min(day)), count_distinct(day) - 1)
    customers = (
        sales.filter(day <= as_of)
        .groupBy(by, "customer_id")
        .agg(interval.alias("days_between"), F.max(day).alias("last_purchase_date"))
    )
    return (
        with_recency(customers, as_of)
        .groupBy(by)
        .agg(
            count("*").alias("customer_count"),
            count("days_between").alias("returning_customers"),
            avg("days_between").alias("avg_days_between_visits"),
            expr("count_if(recency > 2 * days_between)").alias("overdue_customers"),
        )
    )


def customer_activity(sales: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's `recency`, `total_invoices` and `total_sales` up to `as_of`."""
    return (
        sales.filter(col("invoice_day") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("invoice_day")).alias("recency"),
            count_distinct("invoice").alias("total_invoices"),
            F.sum("total_amount").alias("total_sales"),
        )
    )


def rfm_scores(sales: DataFrame, as_of: date, num_bins: int = 5) -> DataFrame:
    """Score customers from 1 to `num_bins` (best) on recency, frequency and monetary value.

    Scores are exact quantile ranks, and customers with equal values get equal scores.
    """
    activity = customer_activity(sales, as_of)
    customers = checkpoint(
        activity.withColumn("total_sales", F.round("total_sales", MONEY_DECIMALS))
    )
    ranked = customers
    measures = ["recency", "total_invoices", "total_sales"]
    for measure, cut_points in equal_frequency_cuts(
        customers, measures, num_bins
    ).items():
        ranked = bucketize(ranked, measure, cut_points, f"{measure}_rank")
    return ranked.select(
        *customers.columns,
        (num_bins - col("recency_rank")).alias("recency_score"),
        (col("total_invoices_rank") + 1).alias("frequency_score"),
        (col("total_sales_rank") + 1).alias("monetary_score"),
    )


def customer_segments(
    sales: DataFrame, as_of: date, num_segments: int = 4
) -> DataFrame:
    """Cluster customers by recency, invoice count and basket size.

    Invoice count and basket size are heavy-tailed, so they are log-transformed. All features are
    scaled to unit standard deviation. Clusters are initialized from equal-sized recency bins, so
    the result is deterministic and fits at least as well as those bins. `segment` 0 holds the most
    recent buyers.
    """
    customers = with_basket_size(customer_activity(sales, as_of)).drop("total_sales")
    features = {
        "x_recency": col("recency").cast("double"),
        "x_invoices": log("total_invoices"),
        "x_basket": log("basket_size"),
    }
    numbered = number_rows(
        customers.withColumns(features),
        ["recency", "customer_id"],
        order_is_unique=True,
    )
    scalers = fit_scalers(numbered, list(features))
    scaled = numbered.withColumns(
        {name: scalers[name].apply(col(name)) for name in features}
    )
    recency_bin = expr(
        f"int((row_no - 1) * {num_segments:d} div {max(numbered.count(), 1)})"
    )
    with cached(scaled.select("row_no", *features)) as cached_features:
        segment = refine_clusters(
            cached_features, list(features), recency_bin, num_segments
        )
    return scaled.select(*customers.columns, segment.alias("segment"))
