"""Analysis of cancellations, which are dropped during cleaning and excluded from sales reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    last,
    lit,
    pmod,
    struct,
    substring,
    trunc,
    when,
)

from tallyframe.functions.numeric import is_positive
from tallyframe.operators.joins import ROWS_PER_TASK, skewed_join
from tallyframe.retail.lines import invoice_day
from tallyframe.storage.scratch import materialize

CANCELLATION_PREFIXES = ("C", "c")

_MATCH_KEY_COLUMNS = ("customer_id", "stock_code", "invoice_date")
# Number of hash buckets per shuffle partition used for hot key detection.
_BUCKETS_PER_TASK = 16


def has_cancellation_prefix() -> Column:
    """Return whether the invoice number starts with a cancellation prefix; never null."""
    return substring("invoice", 1, 1).isin(*CANCELLATION_PREFIXES).eqNullSafe(True)


def cancellation_check(lines: DataFrame, by: str = "country") -> DataFrame:
    """Compare the two cancellation indicators: invoice prefix and non-positive quantity."""
    has_prefix = has_cancellation_prefix()
    is_reversed = (col("quantity") <= 0).eqNullSafe(True)
    price = col("price")
    cancelled_amount = when(
        has_prefix & is_positive(price), F.abs(col("quantity") * price)
    )
    return lines.groupBy(by).agg(
        count("*").alias("line_count"),
        count_if(has_prefix & is_reversed).alias("marked_and_reversed"),
        count_if(has_prefix & ~is_reversed).alias("marked_only"),
        count_if(~has_prefix & is_reversed).alias("reversed_only"),
        coalesce(F.sum(cancelled_amount), lit(0.0)).alias("cancelled_amount"),
    )


def monthly_net_sales(lines: DataFrame, by: str = "country") -> DataFrame:
    """Compute net sales per group and month as reported `gross_sales` minus `returned_sales`.

    A return is an otherwise valid line with a negative quantity. It is attributed to the month of
    the return rather than the original sale. Lines with a null date are excluded.
    """
    amount = col("quantity") * col("price")
    transactions = lines.withColumn(
        "month_start", trunc(invoice_day(lines), "month")
    ).filter(
        expr("customer_id IS NOT NULL AND quantity != 0 AND month_start IS NOT NULL")
        & is_positive(col("price"))
    )
    return (
        transactions.groupBy(by, "month_start")
        .agg(
            F.sum(greatest(amount, lit(0))).alias("gross_sales"),
            F.sum(greatest(-amount, lit(0))).alias("returned_sales"),
        )
        .withColumn("net_sales", expr("gross_sales - returned_sales"))
    )


def match_returns(lines: DataFrame, *, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product at or before it.

    A return is a line with a customer, a positive price and a non-positive quantity. Adds
    `sale_invoice`, `sale_date` and `days_since_sale`, all null if unmatched. Timestamp ties are
    broken by highest invoice number, and one sale may match many returns.

    Lines are pre-aggregated to one row per customer, product and timestamp, so the as-of lookup
    scales with distinct keys rather than line count. Both steps share one shuffle.
    """
    quantity = col("quantity")
    timestamp = col("invoice_date")
    valid_lines = lines.dropna(subset=["customer_id", "quantity"]).filter(
        is_positive(col("price"))
    )
    transactions = valid_lines.select(
        *_MATCH_KEY_COLUMNS, "invoice", (quantity <= 0).alias("is_return")
    )
    sale = when(~col("is_return"), struct(timestamp, "invoice"))
    window = Window.partitionBy("part", "customer_id", "stock_code").orderBy(timestamp)
    matches = (
        _repartition_transactions(
            transactions.dropna(subset=_MATCH_KEY_COLUMNS), rows_per_task
        )
        .groupBy("part", *_MATCH_KEY_COLUMNS)
        .agg(F.max(sale).alias("sale"), bool_or("is_return").alias("has_return"))
        .withColumn("sale", last("sale", ignorenulls=True).over(window))
        .filter("has_return")
        .select(struct(*_MATCH_KEY_COLUMNS).alias("moment"), "sale")
    )
    # The join reads the returns twice, so materialize them to avoid a second full scan.
    return_lines = valid_lines.filter(quantity <= 0).select(
        *_MATCH_KEY_COLUMNS, "invoice", "quantity", "price"
    )
    returns = materialize(return_lines, "returns").withColumn(
        "moment", struct(*_MATCH_KEY_COLUMNS)
    )
    return skewed_join(
        returns, matches, "moment", right_is_unique=True, rows_per_task=rows_per_task
    ).select(
        *("invoice", "stock_code", "customer_id", "invoice_date", "quantity", "price"),
        col("sale.invoice").alias("sale_invoice"),
        col("sale.invoice_date").alias("sale_date"),
        datediff(timestamp, "sale.invoice_date").alias("days_since_sale"),
    )


def _repartition_transactions(transactions: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition by a `part` key that co-locates the rows of each customer-product pair.

    Partitioning is by customer by default, which keeps an invoice's lines adjacent and improves
    shuffle compression. Hot customers are split by product. Hot pairs are first pre-aggregated in
    parallel to at most one sale and one return per timestamp.
    """
    is_hot_customer, is_hot_pair = _detect_hot_keys(transactions, rows_per_task)
    max_invoice = F.max("invoice").alias("invoice")
    deduplicated = (
        transactions.filter(is_hot_pair)
        .groupBy(*_MATCH_KEY_COLUMNS, "is_return")
        .agg(max_invoice)
    )
    partition_key = F.hash("customer_id", when(is_hot_customer, col("stock_code")))
    return (
        transactions.filter(~is_hot_pair)
        .unionByName(deduplicated)
        .repartition(partition_key)
        .withColumn("part", partition_key)
    )


def _detect_hot_keys(
    transactions: DataFrame, rows_per_task: int
) -> tuple[Column, Column]:
    """Return predicates that identify hot customers and hot customer-product pairs.

    Counting by key would shuffle about one row per line, so hash buckets are counted instead. A key
    is hot if its bucket exceeds twice the mean size; pair buckets must also exceed `rows_per_task`.
    """
    num_buckets = _BUCKETS_PER_TASK * int(
        transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    customer_bucket = pmod(F.hash("customer_id"), num_buckets)
    pair_bucket = pmod(F.hash("customer_id", "stock_code"), num_buckets)
    hot_buckets = (
        transactions.select(
            customer_bucket.alias("customer"), pair_bucket.alias("pair")
        )
        .unpivot([], ["customer", "pair"], "key", "bucket")
        .groupBy("key", "bucket")
        .agg(count("*").alias("size"))
        .withColumn("mean", F.sum("size").over(Window.partitionBy("key")) / num_buckets)
        .filter("size > 2 * mean")
        .collect()
    )
    return (
        customer_bucket.isin(
            [row.bucket for row in hot_buckets if row.key == "customer"]
        ),
        pair_bucket.isin(
            [
                row.bucket
                for row in hot_buckets
                if row.key == "pair" and row.size > rows_per_task
            ]
        ),
    )
