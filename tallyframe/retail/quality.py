"""Data quality checks on the invoice lines that cleaning rejects and retains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    grouping,
    when,
)

from tallyframe.functions.columns import quoted
from tallyframe.retail.lines import (
    clean_transactions,
    cleaning_rules,
    invoice_day,
    is_valid_sale,
)

# Lines normally arrive in the nightly load following the sale.
MAX_DELIVERY_DELAY_DAYS = 1


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Return a single row with the original, cleaned and removed line counts."""
    original_count = count("*")
    cleaned_count = count_if(is_valid_sale())
    return lines.agg(
        original_count.alias("original_count"),
        cleaned_count.alias("cleaned_count"),
        (original_count - cleaned_count).alias("removed_count"),
    )


def suspect_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a non-positive quantity or price, with one row per `reason`."""
    checks = {name: col(name) <= 0 for name in ("quantity", "price")}
    reasons = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    invalid_lines = lines.filter(checks["quantity"] | checks["price"])
    return invalid_lines.select(explode(reasons).alias("reason"), "*")


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Count lines per load date by first failed cleaning rule, along with late arrivals.

    Supports both batch and streaming input.
    """
    reasons = [
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in cleaning_rules().items()
    ]
    outcome = col("outcome")
    is_late = datediff("loaded_on", invoice_day(lines)) > MAX_DELIVERY_DELAY_DAYS
    return (
        lines.withColumn("outcome", coalesce(*reasons))
        .groupBy("loaded_on")
        .agg(
            count("*").alias("original_count"),
            *(count_if(outcome == reason).alias(reason) for reason in cleaning_rules()),
            count_if(outcome.isNull()).alias("cleaned_count"),
            count_if(is_late).alias("late_count"),
        )
    )


def repeated_lines_report(lines: DataFrame, by: str = "country") -> DataFrame:
    """Report the count and sales amount of duplicate valid lines, beyond the first occurrence.

    Lines are duplicates if they match on every column except `loaded_on`.
    """
    valid_lines = clean_transactions(lines).drop("loaded_on")
    copies = col("copies")
    amount = col("quantity") * col("price")
    return (
        valid_lines.groupBy(*map(quoted, valid_lines.columns))
        .agg(count("*").alias("copies"))
        .groupBy(by)
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(copies * amount).alias("total_sales"),
            F.sum(copies - 1).alias("surplus_lines"),
            F.sum(when(copies > 1, (copies - 1) * amount).otherwise(0.0)).alias(
                "surplus_sales"
            ),
        )
    )


def inconsistent_invoices(lines: DataFrame) -> DataFrame:
    """Find invoices with more than one customer, country or day, counting null as a distinct value.

    Reports split such invoices or count them more than once.
    """
    attributes = ["customer_id", "country", "day"]
    # One row per invoice, attribute and distinct value, with flags identifying the grouping set.
    distinct_values = (
        lines.withColumn("day", invoice_day(lines))
        .groupingSets(
            [["invoice", attribute] for attribute in attributes], "invoice", *attributes
        )
        .agg(
            count("*").alias("lines"),
            *(
                (grouping(attribute) == 0).alias(f"is_{attribute}")
                for attribute in attributes
            ),
        )
    )
    return (
        distinct_values.groupBy("invoice")
        .agg(
            F.sum(when(col("is_day"), col("lines"))).alias("line_count"),
            count_if("is_customer_id").alias("customer_values"),
            count_if("is_country").alias("country_values"),
            count_if("is_day").alias("day_values"),
        )
        .filter(greatest("customer_values", "country_values", "day_values") > 1)
    )
