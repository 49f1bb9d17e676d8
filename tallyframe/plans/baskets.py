"""Basket size and growth queries by country, month, period, customer and price band."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.jobs.sales_table import report_stored_sales, write_sales
from tallyframe.plans.inputs import (
    BASE_YEAR,
    BASKET_COLUMNS_SQL,
    INVOICES_CTE,
    REPORT_DATE,
    SALES_CTE,
    load_base_year_sales,
    load_lines,
    load_sales,
    quantile_sql,
)
from tallyframe.retail import affinity, baskets, growth
from tallyframe.sources.tables import read_table
from tallyframe.storage.scratch import create_scratch_folder

FIRST_TRADING_MONTH = date(2009, 12, 1)


def basket_size_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average invoice value per country in 2010, in descending order."""
    return baskets.basket_size(load_sales(spark, data_dir), BASE_YEAR)


BASKET_SIZE_BY_COUNTRY_SQL = f"""
WITH {SALES_CTE}
SELECT country, {BASKET_COLUMNS_SQL}
FROM sales
WHERE year(invoice_day) = 2010
GROUP BY country
ORDER BY basket_size DESC
"""


def basket_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles and 99th percentile of invoice value per country in 2010.

    These describe a typical order better than the mean, which is skewed by a few bulk buyers.
    """
    return baskets.basket_quantiles(load_base_year_sales(spark, data_dir))


BASKET_QUANTILES_BY_COUNTRY_SQL = f"""
WITH {SALES_CTE},
baskets AS (
    SELECT country, round(sum(total_amount), 3) AS value
    FROM sales
    WHERE year(invoice_day) = 2010
    GROUP BY country, invoice
)
SELECT
    country,
    count(*) AS total_invoices,
    {quantile_sql("value", 25, 100)} AS p25,
    {quantile_sql("value", 50, 100)} AS p50,
    {quantile_sql("value", 75, 100)} AS p75,
    {quantile_sql("value", 99, 100)} AS p99
FROM baskets
GROUP BY country
"""


def monthly_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly basket size per country, with month-over-month growth."""
    return baskets.monthly_basket_size(load_sales(spark, data_dir))


MONTHS_CTE = f"""{SALES_CTE},
months AS (
    SELECT country, date_trunc('month', invoice_day)::DATE AS month_start, {BASKET_COLUMNS_SQL}
    FROM sales
    WHERE invoice_day IS NOT NULL
    GROUP BY country, month_start
)"""

MONTHLY_BASKET_SIZE_SQL = f"""
WITH {MONTHS_CTE}
SELECT
    this.*,
    earlier.basket_size AS previous_basket_size,
    (this.basket_size - earlier.basket_size) / earlier.basket_size AS basket_size_growth
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.country IS NOT DISTINCT FROM this.country
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
"""


def basket_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each country's monthly basket size."""
    return baskets.basket_size_trend(load_sales(spark, data_dir), FIRST_TRADING_MONTH)


BASKET_SIZE_TREND_SQL = f"""
WITH {MONTHS_CTE},
points AS (SELECT *, date_diff('month', DATE '2009-12-01', month_start) AS x FROM months)
SELECT
    country,
    count(*) AS month_count,
    avg(basket_size) AS mean_basket_size,
    covar_pop(basket_size, x) / nullif(var_pop(x), 0) AS slope,
    mean_basket_size - slope * avg(x) AS intercept
FROM points
GROUP BY country
"""


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket metrics per country for each period in `report_periods`.

    Months, quarters and campaigns overlap, and a sale is counted in every period that covers it.
    """
    periods_df = read_table(spark, data_dir, "report_periods")
    return baskets.metrics_by_period(load_sales(spark, data_dir), periods_df)


PERIOD_METRICS_SQL = f"""
WITH {SALES_CTE}
SELECT period_name, country, {BASKET_COLUMNS_SQL}
FROM sales
JOIN report_periods ON invoice_day BETWEEN start_date AND end_date
GROUP BY period_name, country
"""


def sales_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, total sales and invoice count by country and unit price band."""
    bands_df = read_table(spark, data_dir, "value_bands").filter(
        col("scheme") == "price"
    )
    return baskets.sales_by_price_band(load_sales(spark, data_dir), bands_df)


SALES_BY_PRICE_BAND_SQL = f"""
WITH {SALES_CTE},
bands AS (SELECT * FROM value_bands WHERE scheme = 'price' AND NOT isnan(t))
SELECT
    country,
    band,
    count(*) AS line_count,
    sum(total_amount) AS total_sales,
    count(DISTINCT invoice) AS total_invoices
FROM sales
LEFT JOIN bands ON b <= price AND price < t
GROUP BY country, band
"""


def top_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 invoices by value, for checking that they are genuine orders."""
    return baskets.top_invoices(load_sales(spark, data_dir))


TOP_INVOICES_SQL = f"""
WITH {INVOICES_CTE}
SELECT (row_number() OVER (ORDER BY invoice_value DESC, invoice))::INT AS place, *
FROM invoices
QUALIFY place <= 20
ORDER BY place
"""


def top_customers_by_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 20 customers by basket size in 2010, typically wholesalers."""
    return baskets.top_customers_by_basket(load_base_year_sales(spark, data_dir))


TOP_CUSTOMERS_BY_BASKET_SQL = f"""
WITH {SALES_CTE},
customers AS (
    SELECT
        country,
        customer_id,
        round(sum(total_amount), 3) AS total_sales,
        count(DISTINCT invoice) AS total_invoices,
        total_sales / total_invoices AS basket_size
    FROM sales
    WHERE year(invoice_day) = 2010
    GROUP BY country, customer_id
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY basket_size DESC, customer_id))::INT AS place,
    * EXCLUDE (country)
FROM customers
QUALIFY place <= 20
"""


def half_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the half-year ending on the report date with the previous one, per country.

    Reporting both sales growth and basket size growth separates order volume from order value.
    """
    return growth.period_growth(load_sales(spark, data_dir), REPORT_DATE)


GROWTH_CTE = f"""
earlier AS (
    SELECT country, {BASKET_COLUMNS_SQL}
    FROM sales WHERE invoice_day BETWEEN '2010-12-10' AND '2011-06-09' GROUP BY country
),
later AS (
    SELECT country, {BASKET_COLUMNS_SQL}
    FROM sales WHERE invoice_day BETWEEN '2011-06-10' AND '2011-12-10' GROUP BY country
),
growth AS (
    SELECT
        country,
        earlier.total_sales AS previous_sales,
        earlier.total_invoices AS previous_invoices,
        earlier.basket_size AS previous_basket_size,
        later.total_sales AS current_sales,
        later.total_invoices AS current_invoices,
        later.basket_size AS current_basket_size,
        (current_sales - previous_sales) / previous_sales AS sales_growth,
        (current_basket_size - previous_basket_size) / previous_basket_size AS basket_size_growth
    FROM earlier
    JOIN later USING (country)
)"""

HALF_YEAR_GROWTH_SQL = f"WITH {SALES_CTE}, {GROWTH_CTE} SELECT * FROM growth"


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by half-year sales growth and by half-year basket size growth."""
    return growth.growth_ranking(half_year_growth(spark, data_dir))


GROWTH_RANKING_SQL = f"""
WITH {SALES_CTE}, {GROWTH_CTE}
SELECT
    country,
    sales_growth,
    basket_size_growth,
    (rank() OVER (ORDER BY round(sales_growth, 9) DESC))::INT AS sales_rank,
    (rank() OVER (ORDER BY round(basket_size_growth, 9) DESC))::INT AS basket_size_rank
FROM growth
"""


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country that leads in both growth rates, or the Pareto frontier if none does."""
    return growth.growth_leaders(half_year_growth(spark, data_dir))


GROWTH_LEADERS_SQL = f"""
WITH {SALES_CTE}, {GROWTH_CTE},
rates AS (SELECT *, round(sales_growth, 9) AS s, round(basket_size_growth, 9) AS b FROM growth)
SELECT
    country,
    sales_growth,
    basket_size_growth,
    NOT EXISTS (FROM rates AS rival WHERE rival.s > own.s OR rival.b > own.b) AS leads_both
FROM rates AS own
WHERE NOT EXISTS (
    FROM rates AS rival
    WHERE rival.s >= own.s AND rival.b >= own.b AND (rival.s > own.s OR rival.b > own.b)
)
"""


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's half-year growth by new, regained, retained and lost customers."""
    return growth.growth_drivers(load_sales(spark, data_dir), REPORT_DATE)


GROWTH_DRIVERS_SQL = f"""
WITH {SALES_CTE},
pairs AS (
    SELECT
        country,
        sum(total_amount) FILTER (invoice_day BETWEEN '2010-12-10' AND '2011-06-09') AS earlier,
        sum(total_amount) FILTER (invoice_day BETWEEN '2011-06-10' AND '2011-12-10') AS later,
        CASE
            WHEN earlier > 0 AND later > 0 THEN 'retained'
            WHEN earlier > 0 THEN 'lost'
            WHEN later > 0 AND bool_or(invoice_day < '2010-12-10') THEN 'regained'
            WHEN later > 0 THEN 'new'
        END AS status
    FROM sales
    GROUP BY country, customer_id
)
SELECT
    country,
    status,
    count(*) AS customer_count,
    coalesce(sum(earlier), 0) AS previous_sales,
    coalesce(sum(later), 0) AS current_sales,
    round(current_sales - previous_sales, 3) / sum(sum(earlier)) OVER (PARTITION BY country)
        AS growth_contribution
FROM pairs
WHERE status IS NOT NULL
GROUP BY country, status
"""


def stored_sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table, then use it to rank countries by basket size and both growth rates.

    This is the recommended pattern for recurring reports: clean once, then read only the months needed.
    """
    path = create_scratch_folder(spark, "sales")
    write_sales(load_lines(spark, data_dir), path)
    return report_stored_sales(spark, path, BASE_YEAR, REPORT_DATE)


STORED_SALES_REPORT_RUN_SQL = f"""
WITH {SALES_CTE}, {GROWTH_CTE},
lists AS (
    SELECT 'basket_size' AS report, country, sum(total_amount) / count(DISTINCT invoice) AS figure
    FROM sales WHERE year(invoice_day) = 2010 GROUP BY country
    UNION ALL SELECT 'sales_growth', country, sales_growth FROM growth
    UNION ALL SELECT 'basket_size_growth', country, basket_size_growth FROM growth
)
SELECT
    report,
    (row_number() OVER (
        PARTITION BY report ORDER BY round(figure, 9) DESC, country NULLS FIRST
    ))::INT AS place,
    country,
    figure
FROM lists
ORDER BY report, place
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least 0.1% support, for promotions and product placement.

    A lift above 1 means the products co-occur more often than expected if they were independent.
    """
    return affinity.product_pairs(load_sales(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SALES_CTE},
items AS (
    SELECT invoice, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM (SELECT DISTINCT invoice, stock_code FROM sales)
)
SELECT
    a.stock_code AS stock_code_a,
    b.stock_code AS stock_code_b,
    count(*) AS pair_count,
    min(a.baskets) AS count_a,
    min(b.baskets) AS count_b,
    pair_count / n AS support,
    pair_count / count_a AS confidence_a_to_b,
    pair_count / count_b AS confidence_b_to_a,
    pair_count * n / (count_a * count_b) AS lift
FROM items AS a
JOIN items AS b ON a.invoice = b.invoice AND a.stock_code < b.stock_code,
    (SELECT count(DISTINCT invoice) AS n FROM items)
GROUP BY a.stock_code, b.stock_code, n
HAVING pair_count >= 2 AND 1000 * pair_count >= n
"""
