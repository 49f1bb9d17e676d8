"""DataFrame loaders, SQL fragments and dates shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.dates import calendar_year
from tallyframe.operators.cleaning import exclude_sentinel
from tallyframe.retail.lines import filter_by_period, prepare_sales
from tallyframe.sources.tables import read_table

# The as-of date for the built-in reports.
REPORT_DATE = date(2011, 12, 10)
# The last full calendar year, used for basket reports and model training.
BASE_YEAR = REPORT_DATE.year - 1


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned invoice lines with `total_amount` and `invoice_day` added."""
    return prepare_sales(load_lines(spark, data_dir))


def load_base_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales for `BASE_YEAR`."""
    return filter_by_period(load_sales(spark, data_dir), calendar_year(BASE_YEAR))


def load_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the heroes table."""
    return read_table(spark, data_dir, "heroes")


def load_known_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `hero_id` and `weight`, excluding missing and sentinel weights."""
    return exclude_sentinel(load_heroes(spark, data_dir), "weight").select(
        "hero_id", "weight"
    )


IS_KEPT_SQL = (
    "(customer_id IS NOT NULL AND quantity > 0 AND price > 0 AND NOT isnan(price))"
)

SALES_CTE = f"""
sales AS (
    SELECT *, quantity * price AS total_amount, invoice_date::DATE AS invoice_day
    FROM invoice_lines
    WHERE {IS_KEPT_SQL}
)"""

INVOICES_CTE = f"""{SALES_CTE},
invoices AS (
    SELECT invoice, round(sum(total_amount), 3) AS invoice_value, count(*) AS line_count
    FROM sales
    GROUP BY invoice
)"""

KNOWN_WEIGHTS_CTE = """
known AS (SELECT hero_id, race, weight FROM heroes WHERE weight <> -99 AND NOT isnan(weight))"""

BASKET_COLUMNS_SQL = """
    sum(total_amount) AS total_sales,
    count(DISTINCT invoice) AS total_invoices,
    sum(total_amount) / nullif(count(DISTINCT invoice), 0) AS basket_size"""


def quantile_sql(column: str, k: int | str, num_buckets: int) -> str:
    """Build a SQL quantile: the value at rank ceil(k * n / num_buckets) of n non-null values."""
    sorted_sql = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return f"({sorted_sql})[({k} * count({column}) + {num_buckets - 1}) // {num_buckets}]::DOUBLE"


def iqr_bounds_sql(column: str) -> str:
    """Build the SQL aggregates `q1`, `q3`, `lower_fence` and `upper_fence`."""
    return f"""
    {quantile_sql(column, 1, 4)} AS q1,
    {quantile_sql(column, 3, 4)} AS q3,
    q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence,
    q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence"""


def outlier_report_sql(column_name: str, subquery: str) -> str:
    """Build a one-row query of quartiles, IQR bounds and counts for a subquery's `value` column."""
    return f"""
    SELECT
        '{column_name}' AS column_name,
        *,
        (SELECT count(*) FROM ({subquery}) WHERE value < lower_fence OR value > upper_fence)
            AS outlier_count
    FROM (SELECT count(*) AS value_count, {iqr_bounds_sql("value")} FROM ({subquery}))
    """


def quantile_rank_sql(column: str, num_buckets: int) -> str:
    """Build SQL for a value's zero-based quantile bucket, based on the count of smaller values."""
    return f"({num_buckets} * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER ())::INT"


def weight_statistics_sql(column: str) -> str:
    """Build SQL aggregates for the min, max, mean, sum and sample stddev of a weight column."""
    return f"""
    min({column}) AS min_weight, max({column}) AS max_weight, avg({column}) AS mean_weight,
    sum({column}) AS sum_weight, stddev_samp({column}) AS stddev_weight"""
