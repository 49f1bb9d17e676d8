"""Incremental daily sales metrics per country, from nightly deliveries with late-arriving data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    trunc,
)

from tallyframe.functions.dates import is_in_dates
from tallyframe.operators.literals import inline_table
from tallyframe.retail.lines import prepare_sales
from tallyframe.storage.versioned import KeyedTable, VersionedTable

logger = logging.getLogger(__name__)

_KEYS = ("invoice_day", "country")
_MONTH = "invoice_month"


class DailyMetrics:
    """Line count, total sales, distinct invoices and distinct customers per day and country.

    Distinct counts are not additive across runs, so each run also writes `visits`: its lines
    pre-aggregated to one row per invoice, customer, day and country. Affected dates are recomputed
    from that table. It is partitioned by run and month, and each metrics row lists its contributing
    runs, so a run reads only the partitions containing its dates, regardless of history size.

    A run writes `visits`, `metrics` and finally `deliveries`, all with the same version number, and
    is committed only when the last write completes. After an interruption, the next run reuses the
    version number and overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._visits = VersionedTable(spark, f"{folder}/visits")
        self._metrics = KeyedTable(spark, f"{folder}/metrics", _KEYS)
        self._deliveries = VersionedTable(spark, f"{folder}/deliveries")

    def apply(self, lines: DataFrame, through: date | None = None) -> list[date]:
        """Merge pending deliveries up to and including `through`, and return their load dates.

        A delivery is all lines with the same `loaded_on`, and must be complete when it is applied.
        """
        if through is not None:
            lines = lines.filter(col("loaded_on") <= through)
        applied_dates = self.applied_deliveries()
        is_new = col("loaded_on").isNull() | ~is_in_dates("loaded_on", applied_dates)
        pending_dates = _collect_distinct_dates(lines.filter(is_new), "loaded_on")
        run_id = self._deliveries.next_version()
        logger.info(
            "%d deliveries are applied and %d are new",
            len(applied_dates),
            len(pending_dates),
        )
        # The first run proceeds even without deliveries, so that there is a table to read.
        if not pending_dates and run_id > 0:
            return []

        new_lines = lines.filter(is_in_dates("loaded_on", pending_dates))
        visits = self._visits.write(
            _visits(new_lines, run_id), run_id, partition_by=[_MONTH]
        )
        if run_id > 0:
            visits = self._with_earlier_visits(visits.drop(_MONTH), run_id)
        self._metrics.upsert(_metrics(visits), run_id)
        delivery_log = inline_table(
            self._spark, zip(applied_dates + pending_dates), "loaded_on date"
        )
        self._deliveries.write(delivery_log.coalesce(1), run_id)
        return pending_dates

    def applied_deliveries(self) -> list[date]:
        """Return the `loaded_on` dates of all deliveries merged so far."""
        if not self._deliveries.exists():
            return []
        return sorted(row.loaded_on for row in self._deliveries.read().collect())

    def read(self) -> DataFrame:
        """Read the metrics as of the last committed run."""
        return self._metrics.read(through=self._deliveries.next_version() - 1).drop(
            "runs"
        )

    def _with_earlier_visits(self, visits: DataFrame, run_id: int) -> DataFrame:
        """Union this run's visits with those written by earlier runs for the same dates."""
        is_affected = is_in_dates(
            "invoice_day", _collect_distinct_dates(visits, "invoice_day")
        )
        previous_metrics = self._metrics.read(through=run_id - 1).filter(is_affected)
        months = collect_set(trunc("invoice_day", "month"))
        partitions = (
            previous_metrics.withColumn("run", explode("runs"))
            .groupBy("run")
            .agg(months)
            .collect()
        )
        if not partitions:
            return visits
        return visits.unionByName(
            self._visits.read_parts(_MONTH, dict(partitions)).filter(is_affected)
        )


def _visits(lines: DataFrame, run_id: int) -> DataFrame:
    return (
        prepare_sales(lines)
        .filter(col("invoice_day").isNotNull())
        .groupBy(*_KEYS, "customer_id", "invoice")
        .agg(count("*").alias("line_count"), F.sum("total_amount").alias("total_sales"))
        .withColumns({"run": lit(run_id), _MONTH: trunc("invoice_day", "month")})
        .sortWithinPartitions(_MONTH, "invoice_day")
    )


def _metrics(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*_KEYS).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total_sales").alias("total_sales"),
        count_distinct("invoice").alias("total_invoices"),
        count_distinct("customer_id").alias("customer_count"),
        collect_set("run").alias("runs"),
    )


def _collect_distinct_dates(df: DataFrame, col_name: str) -> list[date]:
    """Collect a column's distinct dates to the driver. Their count is bounded by the date range."""
    dates = [day for (day,) in df.select(col_name).distinct().collect()]
    if None in dates:
        raise ValueError(f"some lines have no {col_name}")
    return sorted(dates)
