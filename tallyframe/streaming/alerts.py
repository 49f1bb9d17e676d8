"""Streaming alerts for invoice lines whose price is an outlier for their product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyframe.functions.dates import calendar_year
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.outliers import grouped_fences
from tallyframe.retail.lines import filter_by_period, prepare_sales
from tallyframe.storage.versioned import VersionedTable
from tallyframe.streaming.job import AppendJob

_LINE_COLUMNS = ("invoice", "stock_code", "invoice_date", "customer_id", "price")


class PriceAlerts(AppendJob):
    """Emits an alert for each sale after `fit_year` priced outside that year's outlier fences.

    Call `fit` before the first run. Products with no sales in `fit_year` produce no alerts.
    """

    schema = (
        "invoice string, stock_code string, invoice_date timestamp_ntz, customer_id bigint, "
        "price double, lower_fence double, upper_fence double"
    )

    def __init__(self, spark: SparkSession, folder: str, fit_year: int):
        super().__init__(spark, f"{folder}/fitted-on-{fit_year}")
        self._fit_period = calendar_year(fit_year)
        self._fences = VersionedTable(spark, f"{self.folder}/fences")

    def fit(self, history_df: DataFrame) -> DataFrame:
        """Compute, store and return each product's outlier fences from historical invoice lines.

        Existing fences are reused so that a restarted job applies the same thresholds.
        """
        if not self._fences.exists():
            sales_df = filter_by_period(prepare_sales(history_df), self._fit_period)
            self._fences.write(grouped_fences(sales_df, "price", ["stock_code"]))
        return self._fences.read()

    def rows(self, lines_df: DataFrame) -> DataFrame:
        new_sales_df = prepare_sales(lines_df).filter(
            col("invoice_day") > self._fit_period.end
        )
        return lookup_join(
            new_sales_df.select(*_LINE_COLUMNS),
            self._fences.read().select("stock_code", "lower_fence", "upper_fence"),
            ["stock_code"],
            "inner",
            condition=expr("price < lower_fence OR price > upper_fence"),
        )
