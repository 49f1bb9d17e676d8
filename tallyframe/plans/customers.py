"""Customer recency, RFM scoring and segmentation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.inputs import (
    REPORT_DATE,
    SALES_CTE,
    load_sales,
    quantile_rank_sql,
)
from tallyframe.retail import customers

FIRST_MONTH_END = date(2009, 12, 31)
LAST_MONTH_END = date(2011, 11, 30)


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last purchase date and recency in days for each customer and country.

    Use this to identify lapsed customers for re-engagement.
    """
    return customers.customer_recency(load_sales(spark, data_dir), REPORT_DATE)


RECENCY_CTE = """
recencies AS (
    SELECT
        customer_id,
        country,
        max(invoice_day) AS last_purchase_date,
        (DATE '2011-12-10' - last_purchase_date)::INT AS recency
    FROM sales
    GROUP BY customer_id, country
)"""

CUSTOMER_RECENCY_SQL = f"WITH {SALES_CTE}, {RECENCY_CTE} SELECT * FROM recencies"


def average_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days since last purchase per country, in ascending order."""
    return customers.average_recency(load_sales(spark, data_dir), REPORT_DATE)


AVERAGE_RECENCY_SQL = f"""
WITH {SALES_CTE}, {RECENCY_CTE}
SELECT country, avg(recency) AS avg_days_since_last_visit
FROM recencies
GROUP BY country
ORDER BY avg_days_since_last_visit NULLS FIRST
"""


def recency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average recency per country at each month end, to track churn trends."""
    return customers.recency_history(
        load_sales(spark, data_dir), FIRST_MONTH_END, LAST_MONTH_END
    )


RECENCY_HISTORY_SQL = f"""
WITH {SALES_CTE},
month_ends AS (
    SELECT last_day(DATE '2009-12-01' + to_months(range::INT)) AS as_of FROM range(24)
),
recencies AS (
    SELECT as_of, country, as_of - max(invoice_day) AS recency
    FROM sales
    JOIN month_ends ON invoice_day <= as_of
    GROUP BY as_of, country, customer_id
)
SELECT as_of, country, count(*) AS customer_count, avg(recency) AS avg_days_since_last_visit
FROM recencies
GROUP BY as_of, country
"""


def visit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average purchase interval and number of overdue customers per country."""
    return customers.visit_intervals(load_sales(spark, data_dir), REPORT_DATE)


VISIT_INTERVALS_SQL = f"""
WITH {SALES_CTE},
gaps AS (
    SELECT *, invoice_day - lag(invoice_day) OVER own_days AS gap
    FROM (SELECT DISTINCT country, customer_id, invoice_day FROM sales)
    WHERE invoice_day <= '2011-12-10'
    WINDOW own_days AS (PARTITION BY country, customer_id ORDER BY invoice_day)
),
customers AS (
    SELECT country, avg(gap) AS usual_gap, DATE '2011-12-10' - max(invoice_day) AS recency
    FROM gaps
    GROUP BY country, customer_id
)
SELECT
    country,
    count(*) AS customer_count,
    count(usual_gap) AS returning_customers,
    avg(usual_gap) AS avg_days_between_visits,
    count(*) FILTER (recency > 2 * usual_gap) AS overdue_customers
FROM customers
GROUP BY country
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer; 5 is the best quintile."""
    return customers.rfm_scores(load_sales(spark, data_dir), REPORT_DATE)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {SALES_CTE},
customers AS (
    SELECT
        customer_id,
        (DATE '2011-12-10' - max(invoice_day))::INT AS recency,
        count(DISTINCT invoice) AS total_invoices,
        round(sum(total_amount), 3) AS total_sales
    FROM sales
    WHERE invoice_day <= '2011-12-10'
    GROUP BY customer_id
)
SELECT
    *,
    5 - {quantile_rank_sql("recency", 5)} AS recency_score,
    1 + {quantile_rank_sql("total_invoices", 5)} AS frequency_score,
    1 + {quantile_rank_sql("total_sales", 5)} AS monetary_score
FROM customers
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value."""
    return customers.customer_segments(load_sales(spark, data_dir), REPORT_DATE)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and sales by month for each monthly acquisition cohort."""
    return customers.cohort_retention(load_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {SALES_CTE},
members AS (
    SELECT customer_id, date_trunc('month', min(invoice_day))::DATE AS cohort_month
    FROM sales
    GROUP BY customer_id
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, invoice_day)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(total_amount) AS total_sales
FROM sales
JOIN members USING (customer_id)
JOIN cohorts USING (cohort_month)
WHERE invoice_day IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
"""
