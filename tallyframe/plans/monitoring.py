"""Current, historical and daily monitoring of customers, sales and invoices per country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.daily_metrics import DailyMetrics
from tallyframe.jobs.summaries import report_from_summaries, write_summaries
from tallyframe.plans.inputs import REPORT_DATE, SALES_CTE, load_lines, load_sales
from tallyframe.retail import monitoring
from tallyframe.storage.scratch import create_scratch_folder

FIRST_REPORT_DATE = date(2009, 12, 5)
# Inclusive load date cutoff for each incremental run; None processes all remaining data.
RUN_CUTOFFS = (date(2011, 10, 31), date(2011, 11, 30), None)


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly report per country for the trailing 1, 2 and 4 weeks and the year to date.

    Countries with no recent activity are included with zeros.
    """
    return monitoring.monitoring_report(load_sales(spark, data_dir), REPORT_DATE)


REPORT_COLUMNS_SQL = ",\n".join(
    f"coalesce({agg_sql} FILTER (invoice_day BETWEEN {start} AND as_of), 0) AS {metric}_{window}"
    for metric, agg_sql in (
        ("customers", "count(DISTINCT customer_id)"),
        ("sales", "sum(total_amount)"),
        ("invoices", "count(DISTINCT invoice)"),
    )
    for window, start in (
        ("1w", "as_of - 6"),
        ("2w", "as_of - 13"),
        ("4w", "as_of - 27"),
        ("ytd", "date_trunc('year', as_of)"),
    )
)

MONITORING_REPORT_SQL = f"""
WITH {SALES_CTE}
SELECT country, {REPORT_COLUMNS_SQL}
FROM (SELECT *, DATE '2011-12-10' AS as_of FROM sales)
GROUP BY country
ORDER BY sales_ytd DESC
"""


def monitoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitoring report for each Saturday, for comparison with the current report.

    Lines are counted by invoice date, including late-arriving lines loaded after that Saturday.
    """
    sales_df = load_sales(spark, data_dir)
    return monitoring.monitoring_history(sales_df, FIRST_REPORT_DATE, REPORT_DATE)


MONITORING_HISTORY_SQL = f"""
WITH {SALES_CTE},
visits AS (
    SELECT country, customer_id, invoice, invoice_day, sum(total_amount) AS total_amount
    FROM sales
    GROUP BY ALL
),
dated AS (SELECT *, DATE '2009-12-05' + 7 * unnest(range(106))::INT AS as_of FROM visits)
SELECT as_of, country, {REPORT_COLUMNS_SQL}
FROM dated
GROUP BY as_of, country
"""


def approx_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monitoring report from pre-aggregated sketches instead of invoice lines.

    Once the sketches are stored, other dates are cheap to query. Distinct counts are approximate.
    """
    summaries_dir = create_scratch_folder(spark, "daily-summaries")
    write_summaries(load_lines(spark, data_dir), summaries_dir)
    return report_from_summaries(spark, summaries_dir, REPORT_DATE)


def daily_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily metrics per country over three runs, updating past days for late data."""
    metrics = DailyMetrics(spark, create_scratch_folder(spark, "daily-metrics"))
    for cutoff in RUN_CUTOFFS:
        metrics.apply(load_lines(spark, data_dir), through=cutoff)
    return metrics.read()


DAILY_METRICS_UPSERT_SQL = f"""
WITH {SALES_CTE}
SELECT
    invoice_day,
    country,
    count(*) AS line_count,
    sum(total_amount) AS total_sales,
    count(DISTINCT invoice) AS total_invoices,
    count(DISTINCT customer_id) AS customer_count
FROM sales
WHERE invoice_day IS NOT NULL
GROUP BY invoice_day, country
"""
