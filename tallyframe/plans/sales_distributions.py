"""Quantiles, ranks, outliers and fitted models for quantities, prices and invoice values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyframe.functions.dates import calendar_year
from tallyframe.jobs.models import StoredQuantileCuts, StoredFences, StoredScaler
from tallyframe.operators import binning, outliers, quantiles
from tallyframe.plans.inputs import (
    BASE_YEAR,
    INVOICES_CTE,
    IS_KEPT_SQL,
    SALES_CTE,
    iqr_bounds_sql,
    outlier_report_sql,
    load_base_year_sales,
    load_lines,
    load_sales,
    quantile_rank_sql,
)
from tallyframe.retail.baskets import invoice_values
from tallyframe.retail.lines import MONEY_DECIMALS, clean_transactions
from tallyframe.storage.scratch import checkpoint, create_scratch_folder

LINE_MEASURES = ("quantity", "price", "total_amount")
QUARTILES_AND_TAILS = (1, 25, 50, 75, 95, 99)
QUANTITY_CUTS = (0, 1, 6, 12, 12, 48, 1000)


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 1 to 100 of quantity, unit price and line amount.

    Each percentile is an observed value, so it can be used directly as a threshold.
    """
    return quantiles.exact_percentiles(load_sales(spark, data_dir), LINE_MEASURES)


EXACT_PERCENTILES_SQL = f"""
WITH {SALES_CTE},
measures AS (
    UNPIVOT (SELECT quantity::DOUBLE AS quantity, price, total_amount FROM sales)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
ordered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY column_name ORDER BY value) AS place,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM measures
),
wanted AS (
    SELECT column_name, unnest(range(1, 101))::INT AS pct, n FROM ordered WHERE place = 1
)
SELECT wanted.column_name, pct, value AS quantile
FROM wanted
JOIN ordered ON ordered.column_name = wanted.column_name AND place = (pct * wanted.n + 99) // 100
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail percentiles of quantity, unit price and line amount."""
    sales = load_sales(spark, data_dir)
    return quantiles.approx_percentiles(sales, LINE_MEASURES, QUARTILES_AND_TAILS)


def quantity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize the quantity of each raw invoice line using fixed cut points."""
    lines = load_lines(spark, data_dir).select("invoice", "stock_code", "quantity")
    return binning.bucketize(lines, "quantity", QUANTITY_CUTS, "bucket_no")


QUANTITY_BUCKETS_SQL = """
SELECT
    invoice,
    stock_code,
    quantity,
    list_sum([(cut < quantity)::INT FOR cut IN [0, 1, 6, 12, 12, 48, 1000]])::INT AS bucket_no
FROM invoice_lines
"""


def invoice_decile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each invoice a decile rank by value; ties get the same rank."""
    return binning.quantile_rank(
        _load_invoice_values(spark, data_dir), "invoice_value", 10
    )


INVOICE_DECILE_RANK_SQL = f"""
WITH {INVOICES_CTE}
SELECT invoice, invoice_value, {quantile_rank_sql("invoice_value", 10)} AS ranking
FROM invoices
"""


def approx_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's approximate percentile rank by value and its inverted score."""
    ranked = binning.approx_quantile_rank(
        _load_invoice_values(spark, data_dir), "invoice_value", 100
    )
    return binning.inverted_score(ranked, 100, "score")


def retail_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts of quantity, price and line amount."""
    return outliers.iqr_fences(load_sales(spark, data_dir), LINE_MEASURES)


RETAIL_OUTLIER_FENCES_SQL = f"WITH {SALES_CTE} " + "UNION ALL".join(
    outlier_report_sql(name, f"SELECT {name} AS value FROM sales")
    for name in LINE_MEASURES
)


def retail_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines whose quantity or price is outside the IQR fences."""
    valid_lines = clean_transactions(load_lines(spark, data_dir))
    fences = StoredFences(spark, create_scratch_folder(spark, "line-fences"))
    fences.fit(valid_lines, ["quantity", "price"])
    return fences.apply(valid_lines).filter("quantity_out = 1 OR price_out = 1")


RETAIL_OUTLIER_LINES_SQL = f"""
WITH kept AS (SELECT * FROM invoice_lines WHERE {IS_KEPT_SQL}),
quantities AS (SELECT {iqr_bounds_sql("quantity")} FROM kept),
prices AS (SELECT {iqr_bounds_sql("price")} FROM kept)
SELECT
    kept.*,
    (quantity NOT BETWEEN quantities.lower_fence AND quantities.upper_fence)::INT AS quantity_out,
    (price NOT BETWEEN prices.lower_fence AND prices.upper_fence)::INT AS price_out
FROM kept, quantities, prices
WHERE quantity_out + price_out > 0
"""


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR price fences per product and count the sales below and above them.

    Per-product fences catch errors, such as a misplaced decimal point, that global fences miss.
    """
    counts = outliers.grouped_outlier_counts(
        load_sales(spark, data_dir), "price", ["stock_code"]
    )
    return counts.withColumnRenamed("value_count", "line_count")


PRODUCT_PRICE_OUTLIERS_SQL = f"""
WITH {SALES_CTE},
fences AS (
    SELECT stock_code, count(*) AS line_count, {iqr_bounds_sql("price")}
    FROM sales
    GROUP BY stock_code
)
SELECT
    fences.*,
    count(*) FILTER (price < lower_fence) AS below_count,
    count(*) FILTER (price > upper_fence) AS above_count
FROM sales
JOIN fences USING (stock_code)
GROUP BY ALL
"""


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outlier invoices and report the basket size at each iteration.

    Each removal narrows the fences. The last row is the first iteration with no outliers.
    """
    iterations = outliers.trim_outliers(
        invoice_values(load_sales(spark, data_dir)), "invoice_value"
    )
    return iterations.withColumnsRenamed(
        {"value_count": "invoice_count", "mean": "basket_size"}
    )


REPEATED_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE {INVOICES_CTE},
passes (round_no, entering, lower_fence, upper_fence, remaining) AS (
    SELECT 0, []::DOUBLE[], 0::DOUBLE, 0::DOUBLE, list(invoice_value ORDER BY invoice_value)
    FROM invoices
    UNION ALL
    SELECT round_no + 1, remaining, low, high, [v FOR v IN remaining IF v BETWEEN low AND high]
    FROM (
        SELECT
            *,
            remaining[(len(remaining) + 3) // 4] AS q1,
            remaining[(3 * len(remaining) + 3) // 4] AS q3,
            q1 - 1.5::DOUBLE * (q3 - q1) AS low,
            q3 + 1.5::DOUBLE * (q3 - q1) AS high
        FROM passes
        WHERE len(remaining) <> len(entering)
    )
)
SELECT
    round_no,
    len(entering) AS invoice_count,
    list_avg(entering) AS basket_size,
    lower_fence,
    upper_fence,
    len(entering) - len(remaining) AS removed_count
FROM passes
WHERE round_no > 0
"""


def scaler_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist a scaler on 2010 sales, then standardize later quantities and prices."""
    scaler = StoredScaler(spark, create_scratch_folder(spark, "scaler"))
    scaler.fit(load_base_year_sales(spark, data_dir), ["quantity", "price"])
    later_sales = load_sales(spark, data_dir).filter(
        col("invoice_day") > calendar_year(BASE_YEAR).end
    )
    return scaler.apply(
        later_sales.select("invoice", "stock_code", "quantity", "price")
    )


SCALER_FIT_APPLY_SQL = f"""
WITH {SALES_CTE},
model AS (
    SELECT
        avg(quantity) AS quantity_mean,
        nullif(stddev_samp(quantity), 0) AS quantity_spread,
        avg(price) AS price_mean,
        nullif(stddev_samp(price), 0) AS price_spread
    FROM sales
    WHERE year(invoice_day) = 2010
)
SELECT
    invoice,
    stock_code,
    quantity,
    price,
    coalesce(quantity / quantity_spread, 0) AS scaled_quantity,
    coalesce(price / price_spread, 0) AS scaled_price,
    coalesce((quantity - quantity_mean) / quantity_spread, 0) AS z_quantity,
    coalesce((price - price_mean) / price_spread, 0) AS z_price
FROM sales, model
WHERE year(invoice_day) > 2010
"""


def decile_cuts_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by binning later line amounts into the persisted 2010 deciles."""
    year = calendar_year(BASE_YEAR)
    day = col("invoice_day")
    sales = load_sales(spark, data_dir).filter(day >= year.start)
    amounts = sales.withColumn("amount", F.round("total_amount", MONEY_DECIMALS))
    deciles = StoredQuantileCuts(spark, create_scratch_folder(spark, "deciles"))
    deciles.fit(amounts.filter(day <= year.end), "amount", 10)
    sample_filters = {"fit_count": day <= year.end, "later_count": day > year.end}
    return deciles.drift(amounts, "amount", sample_filters)


DECILE_CUTS_FIT_APPLY_SQL = f"""
WITH {SALES_CTE},
amounts AS (
    SELECT round(total_amount, 3) AS amount, year(invoice_day) = 2010 AS is_fit
    FROM sales
    WHERE year(invoice_day) >= 2010
),
fitted AS (
    SELECT list(amount ORDER BY amount) AS ordered FROM amounts WHERE is_fit HAVING count(*) > 0
),
model AS (SELECT [ordered[(i * len(ordered) + 9) // 10] FOR i IN range(1, 11)] AS cuts FROM fitted),
ranks AS (SELECT unnest(range(11))::INT AS ranking, cuts FROM model),
ranked AS (SELECT len([cut FOR cut IN cuts IF cut < amount]) AS ranking, is_fit FROM amounts, model)
SELECT
    ranks.ranking,
    cuts[ranks.ranking + 1] AS upper_cut,
    count(*) FILTER (is_fit) AS fit_count,
    count(*) FILTER (NOT is_fit) AS later_count
FROM ranks
LEFT JOIN ranked ON ranked.ranking = ranks.ranking
GROUP BY ALL
"""


def _load_invoice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint invoice values, as ranking reads them twice (cut points, then ranks)."""
    return checkpoint(invoice_values(load_sales(spark, data_dir)).drop("line_count"))
