"""Pre-aggregate daily summaries so that the monitoring report for any date runs in seconds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.retail.lines import prepare_sales
from tallyframe.retail.monitoring import daily_summaries, approx_monitoring_report
from tallyframe.storage.versioned import VersionedTable


def write_summaries(lines: DataFrame, path: str) -> DataFrame:
    """Aggregate invoice lines by country and day, and overwrite the summary table."""
    return VersionedTable(lines.sparkSession, path).write(
        daily_summaries(prepare_sales(lines))
    )


def report_from_summaries(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Build the monitoring report with approximate counts, without scanning invoice lines."""
    return approx_monitoring_report(VersionedTable(spark, path).read(), as_of)
