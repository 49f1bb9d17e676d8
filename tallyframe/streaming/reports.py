"""Retail reports updated incrementally from a stream of invoice lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, when

from tallyframe.functions.dates import week_end
from tallyframe.retail.baskets import with_basket_size
from tallyframe.retail.customers import last_purchases
from tallyframe.retail.lines import prepare_sales
from tallyframe.retail.monitoring import (
    DEFAULT_WEEKS,
    DISTINCT_MEASURES,
    daily_summaries,
    approx_monitoring_report,
    report_windows,
    pivot_windows,
)
from tallyframe.retail.quality import delivery_audit
from tallyframe.storage.versioned import VersionedTable
from tallyframe.streaming.distinct import DistinctTotalsJob
from tallyframe.streaming.job import UpsertJob

_REFERENCE_SATURDAY = date(2000, 1, 1)
_OUT_OF_WINDOW = "outside"


class DeliveryAudit(UpsertJob):
    """Audits the data quality of each nightly load; see `retail.quality.delivery_audit`."""

    keys = ("loaded_on",)
    has_large_state = False

    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        return delivery_audit(lines_df)


class LastPurchases(UpsertJob):
    """Tracks the latest purchase date per customer and country, even with out-of-order data.

    Recency changes daily and is not stored; `retail.customers.with_recency` adds it for any date.
    """

    keys = ("customer_id", "country")

    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        return last_purchases(prepare_sales(lines_df))


class DailySummaries(UpsertJob):
    """Maintains sales and distinct-count sketches per country and day, for reports as of any date.

    Unlike `MonitoringReport`, counts are approximate and state grows only with the number of days.
    """

    keys = ("country", "invoice_day")

    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        return daily_summaries(prepare_sales(lines_df))

    def report(self, as_of: date, weeks: Sequence[int] = DEFAULT_WEEKS) -> DataFrame:
        """Report on all lines processed so far; see `retail.monitoring.approx_monitoring_report`."""
        return approx_monitoring_report(self.read(), as_of, weeks)


class WeeklySales(DistinctTotalsJob):
    """Tracks sales, invoices, customers and basket size per country and Sunday-to-Saturday week."""

    keys = ("week_end", "country")

    def keyed_sales(self, lines_df: DataFrame) -> DataFrame:
        day = col("invoice_day")
        sales_df = prepare_sales(lines_df).filter(day.isNotNull())
        return sales_df.withColumn("week_end", week_end(day, _REFERENCE_SATURDAY))

    def read(self) -> DataFrame:
        weekly_df = self.table.read().selectExpr(
            *self.keys,
            "sales AS total_sales",
            "invoices AS total_invoices",
            "customers AS customer_count",
        )
        return with_basket_size(weekly_df)


class MonitoringReport(DistinctTotalsJob):
    """Maintains the monitoring report for one date; see `retail.monitoring.monitoring_report`.

    The state is valid for only one set of windows, so each set gets its own subfolder.
    """

    keys = ("window", "country")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        weeks: Sequence[int] = DEFAULT_WEEKS,
    ):
        self._windows = report_windows(as_of, weeks)
        super().__init__(spark, f"{folder}/{as_of}-{'-'.join(self._windows)}")
        self._report = VersionedTable(spark, f"{self.folder}/report")

    def keyed_sales(self, lines_df: DataFrame) -> DataFrame:
        day = col("invoice_day")
        window_labels = [
            when(window.contains(day), name) for name, window in self._windows.items()
        ]
        # Out-of-window lines only keep their country in the report and need no distinct counts.
        fallback_label = when(coalesce(*window_labels).isNull(), _OUT_OF_WINDOW)
        window = col("window")
        distinct_columns = {
            name: when(window != _OUT_OF_WINDOW, col(name))
            for name in DISTINCT_MEASURES.values()
        }
        return (
            prepare_sales(lines_df)
            .withColumn("window", explode(array(*window_labels, fallback_label)))
            .filter(window.isNotNull())
            .withColumns(distinct_columns)
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        super().store(changes_df, batch_id)
        self._report.write(
            pivot_windows(self.table.read(), ["country"], self._windows), batch_id
        )

    def read(self) -> DataFrame:
        return self._report.read()
