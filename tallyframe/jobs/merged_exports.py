"""Merge invoice exports with different column names and timestamp formats into one sales table."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, trunc

from tallyframe.jobs.sales_table import write_sales
from tallyframe.sources.invoice_csv import read_invoices


@dataclass(frozen=True)
class Export:
    """Source configuration for a directory of invoice CSV files."""

    folder: str
    columns: Mapping[str, str] | None = None
    """Maps each available field to its CSV header. If omitted, fields are matched by position."""
    options: Mapping[str, str] = field(default_factory=dict)
    """Options for Spark's CSV reader."""


def merge_exports(
    spark: SparkSession, exports: Mapping[str, Export], output_dir: str
) -> DataFrame:
    """Write the cleaned lines of all exports to one sales table and return its monthly metrics.

    The `feed` column holds each line's export name. ISO and month-first timestamps may be mixed
    within an export. See `aggregate_monthly_metrics` for the returned metrics.
    """
    feeds = [
        read_invoices(
            spark, export.folder, columns=export.columns, **export.options
        ).withColumn("feed", lit(name))
        for name, export in exports.items()
    ]
    lines = reduce(DataFrame.unionByName, feeds)
    return aggregate_monthly_metrics(
        write_sales(lines, output_dir, compact=True, also_keep=["feed"])
    )


def aggregate_monthly_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate line count, sales, and distinct invoices and customers by feed, country and month."""
    month = trunc("invoice_day", "month").alias("month_start")
    return sales.groupBy("feed", "country", month).agg(
        count("*").alias("line_count"),
        F.sum("total_amount").alias("total_sales"),
        count_distinct("invoice").alias("total_invoices"),
        count_distinct("customer_id").alias("customer_count"),
    )
