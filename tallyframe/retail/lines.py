"""Clean raw invoice lines and derive the sales table used by all reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyframe.functions.columns import column
from tallyframe.functions.dates import Period, to_day
from tallyframe.functions.numeric import is_positive

# Prices have up to three decimals. Rounding sums to the same scale removes floating-point noise, so
# equal amounts compare as equal regardless of summation order.
MONEY_DECIMALS = 3

# Columns to include when writing the sales table.
SALES_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "price",
    "customer_id",
    "country",
    "total_amount",
    "invoice_day",
)


def standardize_column_names(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Rename source columns to the standard names used by the reports.

    `columns` maps standard names to source names, e.g. `{"customer_id": "Customer ID"}`. An
    existing column with a target name is overwritten.
    """
    renamed = lines.withColumns(
        {target: column(source) for target, source in columns.items()}
    )
    return renamed.drop(
        *(source for source in columns.values() if source.lower() not in columns)
    )


def cleaning_rules() -> dict[str, Column]:
    """Return the predicates a valid line must satisfy, keyed by rejection reason."""
    return {
        "no_customer": col("customer_id").isNotNull(),
        "bad_quantity": is_positive(col("quantity")),
        "bad_price": is_positive(col("price")),
    }


def is_valid_sale() -> Column:
    """Check whether a line has a customer, a positive quantity and a positive price."""
    has_customer, has_quantity, has_price = cleaning_rules().values()
    return has_customer & has_quantity & has_price


def clean_transactions(
    lines: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter out invalid invoice lines. See `standardize_column_names` for `columns`.

    Cancellations are dropped rather than netted, so sales are gross. Lines are not deduplicated.
    """
    return (standardize_column_names(lines, columns) if columns else lines).filter(
        is_valid_sale()
    )


def invoice_day(lines: DataFrame, strict_dates: bool = True) -> Column:
    """Convert `invoice_date`, a timestamp or month-first string, to a date.

    Unparseable strings fail the job, or become null if `strict_dates` is False.
    """
    return to_day(
        col("invoice_date"), lines.schema["invoice_date"].dataType, strict=strict_dates
    )


def prepare_sales(
    lines: DataFrame,
    strict_dates: bool = True,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the lines and add `total_amount` and `invoice_day`.

    `columns` maps standard names to source names where they differ; see `standardize_column_names`.
    """
    valid_lines = clean_transactions(lines, columns)
    amount = col("quantity") * col("price")
    day = invoice_day(valid_lines, strict_dates)
    return valid_lines.withColumns({"total_amount": amount, "invoice_day": day})


def filter_by_period(sales: DataFrame, period: Period) -> DataFrame:
    """Return the sales within `period`, including its end date."""
    return sales.filter(period.contains(col("invoice_day")))


def rounded_sales() -> Column:
    """Return the sum of `total_amount`, rounded for stable ranking and comparison."""
    return F.round(F.sum("total_amount"), MONEY_DECIMALS)
