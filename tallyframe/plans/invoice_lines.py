"""Queries that explore, profile, validate and clean the raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyframe.functions.dates import comparison_periods
from tallyframe.jobs.sales_table import write_sales
from tallyframe.operators import profiling
from tallyframe.operators.ordering import number_rows
from tallyframe.plans.inputs import (
    IS_KEPT_SQL,
    REPORT_DATE,
    SALES_CTE,
    load_lines,
    load_sales,
)
from tallyframe.retail import cancellations, lines, quality
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS
from tallyframe.storage.scratch import create_scratch_folder

PREVIEW_ROWS = 20


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 arbitrary invoice lines as a preview."""
    return load_lines(spark, data_dir).limit(PREVIEW_ROWS)


def sorted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the raw invoice lines and assign sequential row numbers.

    Rows are ordered by customer ID, then by invoice date descending. The row numbers can be used
    for pagination or to reference a line.
    """
    tie_breakers = ["invoice", "stock_code", "quantity", "price"]
    lines_df = load_lines(spark, data_dir).select(
        "customer_id", "invoice_date", *tie_breakers
    )
    return number_rows(lines_df, ["customer_id", desc("invoice_date"), *tie_breakers])


SORTED_LINES_SQL = """
SELECT
    row_number() OVER (
        ORDER BY customer_id NULLS FIRST, invoice_date DESC NULLS LAST, invoice NULLS FIRST,
            stock_code NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST
    ) AS row_no,
    customer_id, invoice_date, invoice, stock_code, quantity, price
FROM invoice_lines
ORDER BY row_no
"""


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stock code and description pairs.

    A code can have many descriptions because products get renamed and staff add notes to the field.
    """
    return load_lines(spark, data_dir).select("stock_code", "description").distinct()


DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT stock_code, description FROM invoice_lines"


def retail_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the raw lines to gauge how much data cleaning will drop."""
    return profiling.null_profile(load_lines(spark, data_dir))


RETAIL_NULL_PROFILE_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM invoice_lines"


def invoice_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null count, exact cardinality and skew to guide key selection."""
    return profiling.column_profile(load_lines(spark, data_dir))


INVOICE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT
        '{name}' AS column_name,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
        count(value) AS distinct_count,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        top_count / sum(n) AS top_share
    FROM (SELECT {name} AS value, count(*) AS n FROM invoice_lines GROUP BY value)
    """ for name in INVOICE_LINE_COLUMNS)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count per column without shuffling the raw values."""
    return profiling.approx_cardinality_profile(load_lines(spark, data_dir))


def invoice_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of countries and stock codes that form separate groups in reports."""
    return profiling.find_spelling_variants(
        load_lines(spark, data_dir), ["country", "stock_code"]
    )


INVOICE_SPELLING_VARIANTS_SQL = """
WITH counts AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM (UNPIVOT invoice_lines ON country, stock_code INTO NAME column_name VALUE spelling)
    GROUP BY column_name, spelling
)
SELECT *, first(spelling) OVER alike AS usual_spelling
FROM counts
WINDOW alike AS (
    PARTITION BY column_name, nfc_normalize(lower(trim(spelling, ' ')))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
"""


def suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a non-positive quantity or price.

    These are mostly returns, write-offs and corrections. A line appears once per failed check.
    """
    return quality.suspect_lines(load_lines(spark, data_dir))


SUSPECT_LINES_SQL = """
SELECT 'quantity' AS reason, * FROM invoice_lines WHERE quantity <= 0
UNION ALL
SELECT 'price', * FROM invoice_lines WHERE price <= 0
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales for reporting: lines with a customer ID and positive quantity and price."""
    return lines.clean_transactions(load_lines(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = f"SELECT * FROM invoice_lines WHERE {IS_KEPT_SQL}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original, cleaned and removed row counts to detect excessive data loss."""
    return quality.cleaning_audit(load_lines(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT
    count(*) AS original_count,
    count(*) FILTER {IS_KEPT_SQL} AS cleaned_count,
    original_count - cleaned_count AS removed_count
FROM invoice_lines
"""


def half_year_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last six months of cleaned lines with amounts, to drill into growth metrics."""
    _, period = comparison_periods(REPORT_DATE, months=6)
    return lines.filter_by_period(load_sales(spark, data_dir), period).select(
        *lines.SALES_COLUMNS
    )


HALF_YEAR_SALES_LINES_SQL = f"""
WITH {SALES_CTE}
SELECT * EXCLUDE (invoice_date, loaded_on)
FROM sales
WHERE invoice_day BETWEEN '2011-06-10' AND '2011-12-10'
"""


def prepared_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table partitioned by month and read it back.

    Downstream reports can skip cleaning and benefit from partition pruning.
    """
    return write_sales(
        load_lines(spark, data_dir), create_scratch_folder(spark, "sales")
    )


PREPARED_SALES_TABLE_SQL = f"""
WITH {SALES_CTE}
SELECT * EXCLUDE (invoice_date, loaded_on), date_trunc('month', invoice_day)::DATE AS invoice_month
FROM sales
"""


def cancellation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cancelled amount per country and how consistently cancellations are flagged.

    Cleaning detects cancellations by quantity alone, so mismatches with the invoice prefix matter.
    """
    return cancellations.cancellation_check(load_lines(spark, data_dir))


CANCELLATION_CHECK_SQL = """
WITH signs AS (
    SELECT *, left(invoice, 1) IN ('C', 'c') AS marked, coalesce(quantity <= 0, false) AS reversed
    FROM invoice_lines
)
SELECT
    country,
    count(*) AS line_count,
    count(*) FILTER (marked AND reversed) AS marked_and_reversed,
    count(*) FILTER (marked AND NOT reversed) AS marked_only,
    count(*) FILTER (reversed AND NOT marked) AS reversed_only,
    coalesce(
        sum(abs(quantity::BIGINT) * price) FILTER (marked AND price > 0 AND NOT isnan(price)), 0
    ) AS cancelled_amount
FROM signs
GROUP BY country
"""


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per country, gross and net of the returns that cleaning drops."""
    return cancellations.monthly_net_sales(load_lines(spark, data_dir))


MONTHLY_NET_SALES_SQL = """
SELECT
    country,
    date_trunc('month', invoice_date)::DATE AS month_start,
    coalesce(sum(quantity * price) FILTER (quantity > 0), 0) AS gross_sales,
    coalesce(-sum(quantity * price) FILTER (quantity < 0), 0) AS returned_sales,
    gross_sales - returned_sales AS net_sales
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity <> 0 AND price > 0 AND NOT isnan(price)
    AND invoice_date IS NOT NULL
GROUP BY country, month_start
"""


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates inflate each country's line count and sales.

    Cleaning does not deduplicate, since a re-sent line looks the same as an item scanned twice.
    """
    return quality.repeated_lines_report(load_lines(spark, data_dir))


REPEATED_LINES_REPORT_SQL = f"""
WITH {SALES_CTE},
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice, stock_code, description, quantity, invoice_date, price,
            customer_id, country
    ) > 1 AS is_surplus
    FROM sales
)
SELECT
    country,
    count(*) AS line_count,
    sum(total_amount) AS total_sales,
    count(*) FILTER (is_surplus) AS surplus_lines,
    coalesce(sum(total_amount) FILTER (is_surplus), 0) AS surplus_sales
FROM copies
GROUP BY country
"""


def invoice_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with more than one customer, country or date.

    Grouped reports count these invoices once in every group they appear in.
    """
    return quality.inconsistent_invoices(load_lines(spark, data_dir))


INVOICE_CONSISTENCY_CHECK_SQL = """
SELECT
    invoice,
    count(*) AS line_count,
    count(DISTINCT [customer_id]) AS customer_values,
    count(DISTINCT [country]) AS country_values,
    count(DISTINCT [invoice_date::DATE]) AS day_values
FROM invoice_lines
GROUP BY invoice
HAVING greatest(customer_values, country_values, day_values) > 1
"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to its most likely original sale.

    The result shows the days from sale to return and which returns are unmatched.
    """
    return cancellations.match_returns(load_lines(spark, data_dir))


RETURN_MATCHING_SQL = f"""
WITH {SALES_CTE},
moments AS (
    SELECT customer_id, stock_code, invoice_date AS sale_date, max(invoice) AS sale_invoice
    FROM sales
    GROUP BY ALL
)
SELECT
    invoice, line.stock_code, line.customer_id, invoice_date, quantity, price,
    sale_invoice, sale_date, (invoice_date::DATE - sale_date::DATE)::INT AS days_since_sale
FROM invoice_lines AS line
ASOF LEFT JOIN moments
    ON line.customer_id = moments.customer_id
    AND line.stock_code = moments.stock_code
    AND invoice_date >= sale_date
WHERE line.customer_id IS NOT NULL AND quantity <= 0 AND price > 0 AND NOT isnan(price)
"""
