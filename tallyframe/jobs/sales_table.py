"""Write and read the prepared sales table that the retail reports are built on."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, trunc

from tallyframe.functions.dates import Period, calendar_year, comparison_periods
from tallyframe.retail.baskets import period_metrics
from tallyframe.retail.growth import GROWTH_METRICS, RATE_DECIMALS, period_growth
from tallyframe.retail.lines import SALES_COLUMNS, filter_by_period, prepare_sales
from tallyframe.storage.versioned import VersionedTable


def write_sales(
    lines: DataFrame, path: str, compact: bool = False, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and price invoice lines, write them partitioned by `invoice_month`, and return them.

    Undated lines go to the null partition. Each run replaces the whole table, but only after the
    write completes. `also_keep` lists columns to write in addition to `SALES_COLUMNS`.

    By default there is no shuffle: each task writes one file per month in its input, which produces
    many small files if the input is not ordered by time. Set `compact` to rebalance by month before
    writing; large months are still split across tasks.
    """
    sales = prepare_sales(lines).select(
        *SALES_COLUMNS, *also_keep, trunc("invoice_day", "month").alias("invoice_month")
    )
    if compact:
        sales = sales.hint("rebalance", "invoice_month")
    return VersionedTable(lines.sparkSession, path).write(
        sales, partition_by=["invoice_month"]
    )


def read_sales(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read the sales table, optionally filtered to `period` with partition pruning by month."""
    sales = VersionedTable(spark, path).read()
    if period is None:
        return sales
    month_range = Period(period.start.replace(day=1), period.end)
    return filter_by_period(
        sales.filter(month_range.contains(col("invoice_month"))), period
    )


def report_stored_sales(
    spark: SparkSession,
    path: str,
    year: int,
    as_of: date,
    metrics: Sequence[str] = GROWTH_METRICS,
) -> DataFrame:
    """Rank countries by basket size and growth, reading only the required month partitions.

    The `report` column identifies the ranking. `basket_size` covers `year`, and each of `metrics`
    adds a ranking such as `sales_growth` for the six months up to `as_of`. `place` is the rank by
    descending `figure`, with ties broken by country.
    """
    if not metrics or not set(metrics) <= set(GROWTH_METRICS):
        raise ValueError(
            f"metrics must be some of {GROWTH_METRICS}, got {list(metrics)}"
        )
    previous, current = comparison_periods(as_of, months=6)
    baskets = period_metrics(
        read_sales(spark, path, calendar_year(year)), calendar_year(year)
    )
    growth = period_growth(
        read_sales(spark, path, Period(previous.start, current.end)), as_of
    )
    reports = baskets.unpivot("country", "basket_size", "report", "figure").union(
        growth.unpivot(
            "country", [f"{metric}_growth" for metric in metrics], "report", "figure"
        )
    )
    window = Window.partitionBy("report").orderBy(
        F.round("figure", RATE_DECIMALS).desc(), "country"
    )
    rank = row_number().over(window).alias("place")
    return reports.select("report", rank, "country", "figure").orderBy(
        "report", "place"
    )
