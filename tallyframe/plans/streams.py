"""Plans that run each streaming job until all available invoice lines are processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.customers import CUSTOMER_RECENCY_SQL
from tallyframe.plans.inputs import (
    BASE_YEAR,
    REPORT_DATE,
    SALES_CTE,
    iqr_bounds_sql,
    load_lines,
)
from tallyframe.plans.monitoring import MONITORING_REPORT_SQL
from tallyframe.retail.customers import with_recency
from tallyframe.sources.tables import stream_table
from tallyframe.storage.scratch import create_scratch_folder
from tallyframe.streaming.alerts import PriceAlerts
from tallyframe.streaming.job import StreamJob
from tallyframe.streaming.reports import (
    DailySummaries,
    DeliveryAudit,
    LastPurchases,
    MonitoringReport,
    WeeklySales,
)


def stream_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monitoring report incrementally from the invoice line stream."""
    job = MonitoringReport(
        spark, create_scratch_folder(spark, "monitoring"), REPORT_DATE
    )
    return _run_and_read(job, data_dir)


STREAM_MONITORING_REPORT_SQL = MONITORING_REPORT_SQL


def stream_approx_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the approximate monitoring report from streamed daily summaries.

    The summaries can be reused for any report date.
    """
    job = DailySummaries(spark, create_scratch_folder(spark, "daily-summaries"))
    job.catch_up(stream_table(spark, data_dir, "invoice_lines"))
    return job.report(REPORT_DATE)


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by country and week, counting late data in its event-time week."""
    return _run_and_read(
        WeeklySales(spark, create_scratch_folder(spark, "weekly-sales")), data_dir
    )


STREAM_WEEKLY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT
    invoice_day + (6 - dayofweek(invoice_day))::INT AS week_end,
    country,
    sum(total_amount) AS total_sales,
    count(DISTINCT invoice) AS total_invoices,
    count(DISTINCT customer_id) AS customer_count,
    total_sales / total_invoices AS basket_size
FROM sales
WHERE invoice_day IS NOT NULL
GROUP BY week_end, country
"""


def stream_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's latest purchase per country from the stream."""
    job = LastPurchases(spark, create_scratch_folder(spark, "last-purchases"))
    return with_recency(_run_and_read(job, data_dir), REPORT_DATE)


STREAM_CUSTOMER_RECENCY_SQL = CUSTOMER_RECENCY_SQL


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain data quality and late-arrival counts for each nightly load."""
    return _run_and_read(
        DeliveryAudit(spark, create_scratch_folder(spark, "delivery-audit")), data_dir
    )


STREAM_DELIVERY_AUDIT_SQL = """
WITH outcomes AS (
    SELECT
        *,
        CASE
            WHEN customer_id IS NULL THEN 'customer'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
            WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price'
        END AS fault
    FROM invoice_lines
)
SELECT
    loaded_on,
    count(*) AS original_count,
    count(*) FILTER (fault = 'customer') AS no_customer,
    count(*) FILTER (fault = 'quantity') AS bad_quantity,
    count(*) FILTER (fault = 'price') AS bad_price,
    count(*) FILTER (fault IS NULL) AS cleaned_count,
    count(*) FILTER (loaded_on - invoice_date::DATE > 1) AS late_count
FROM outcomes
GROUP BY loaded_on
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each post-2010 line priced outside its product's 2010 IQR fences."""
    job = PriceAlerts(spark, create_scratch_folder(spark, "price-alerts"), BASE_YEAR)
    job.fit(load_lines(spark, data_dir))
    return _run_and_read(job, data_dir)


STREAM_OUTLIER_ALERTS_SQL = f"""
WITH {SALES_CTE},
fences AS (
    SELECT stock_code, {iqr_bounds_sql("price")}
    FROM sales
    WHERE year(invoice_day) = 2010
    GROUP BY stock_code
)
SELECT invoice, stock_code, invoice_date, customer_id, price, lower_fence, upper_fence
FROM sales
JOIN fences USING (stock_code)
WHERE year(invoice_day) > 2010 AND price NOT BETWEEN lower_fence AND upper_fence
"""


def _run_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(stream_table(job.spark, data_dir, "invoice_lines"))
    return job.read()
