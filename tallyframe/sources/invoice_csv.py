"""Read, parse and validate the eight-column invoice CSV export."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from tallyframe.functions import parsing
from tallyframe.sources import archive
from tallyframe.sources.csv_files import (
    read_fields,
    read_header,
    split_fields,
    stream_fields,
)

FIELDS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)
TIMESTAMP_FORMATS = ("any", "month-first", "iso")


def read_invoices(
    spark: SparkSession,
    folder: str,
    times: str = "any",
    columns: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder of invoice CSV files into a typed DataFrame with a `source_file` column.

    Every record produces a row; unparseable fields become null. `times` sets the timestamp format:
    `month-first` (`3/7/2010 9:05`), `iso` (`2010-03-07 09:05:00`), or `any` to accept both.

    Fields are matched by position, unless `columns` maps each available field to its CSV header.
    """
    field_names = FIELDS
    if columns is not None and (headers := read_header(spark, folder, **options)):
        if missing_headers := sorted(set(columns.values()) - set(headers)):
            raise ValueError(
                f"the export in {folder} lacks the columns {missing_headers}"
            )
        field_by_index = {
            headers.index(header): name for name, header in columns.items()
        }
        field_names = [
            field_by_index.get(i, f"unused_{i}") for i in range(len(headers))
        ]
    null_columns = {
        name: lit(None).cast("string") for name in FIELDS if name not in field_names
    }
    return _cast_fields(
        read_fields(spark, folder, field_names, **options).withColumns(null_columns),
        times,
    )


def stream_invoices(
    spark: SparkSession, folder: str, times: str = "any", **options: str
) -> DataFrame:
    """Stream existing and new invoice CSV files from a folder, parsed as in `read_invoices`."""
    return _cast_fields(stream_fields(spark, folder, FIELDS, **options), times)


def find_malformed_lines(lines_df: DataFrame, times: str = "any") -> DataFrame:
    """Return the archived records that fail validation, with the first failure as `reason`.

    The reason is `field_count` if the line does not have exactly eight correctly quoted fields.
    Otherwise it is the name of the first non-null field that cannot be parsed.
    """
    raw_line = col("raw_line")
    records_df = archive.filter_records(lines_df).withColumn(
        "record", split_fields(raw_line, FIELDS)
    )
    parse_errors = [
        when(col(name).isNotNull() & value.isNull(), name)
        for name, value in _parsed_fields(times).items()
    ]
    field_count_error = when(
        ~archive.has_field_count(raw_line, len(FIELDS)), "field_count"
    )
    # Explode an array of zero or one reasons to filter after parsing. Spark would push a plain
    # filter below the projection and split the line again for every field in the predicate.
    reasons = array_compact(array(coalesce(field_count_error, *parse_errors)))
    return records_df.select(*lines_df.columns, "record.*").select(
        *lines_df.columns, explode(reasons).alias("reason")
    )


def _cast_fields(raw_df: DataFrame, times: str) -> DataFrame:
    source_file = col("_metadata.file_path").alias("source_file")
    return raw_df.withColumns(_parsed_fields(times)).select(*FIELDS, source_file)


def _parsed_fields(times: str) -> dict[str, Column]:
    """Return the parsing expression for each non-string field, in field order."""
    if times not in TIMESTAMP_FORMATS:
        raise ValueError(f"times must be one of {TIMESTAMP_FORMATS}, got {times!r}")
    month_first = parsing.parse_month_first_time(col("invoice_date"))
    iso = parsing.parse_as(col("invoice_date"), "timestamp")
    timestamp = {
        "any": coalesce(month_first, iso),
        "month-first": month_first,
        "iso": iso,
    }[times]
    return {
        "quantity": parsing.cast_if_matches(
            col("quantity"), parsing.PLAIN_INTEGER, "int"
        ),
        "invoice_date": timestamp,
        "price": parsing.cast_if_matches(col("price"), parsing.PLAIN_DECIMAL, "double"),
        "customer_id": parsing.parse_identifier(col("customer_id")),
    }
