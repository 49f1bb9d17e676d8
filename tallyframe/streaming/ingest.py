"""Exactly-once ingestion of invoice CSV files into Parquet.

Both jobs consume the stream returned by `sources.invoice_csv.stream_invoices`.
"""

from pyspark.sql import DataFrame

from tallyframe.retail.lines import SALES_COLUMNS, prepare_sales
from tallyframe.streaming.job import AppendJob


class InvoiceIngestJob(AppendJob):
    """Ingests every record as a typed row with its `source_file`, without cleaning."""

    schema = (
        "invoice string, stock_code string, description string, quantity int, "
        "invoice_date timestamp_ntz, price double, customer_id bigint, country string, "
        "source_file string"
    )

    def rows(self, lines_df: DataFrame) -> DataFrame:
        return lines_df


class SalesIngestJob(AppendJob):
    """Ingests cleaned sales records with their `total_amount` and `invoice_day`."""

    schema = (
        "invoice string, stock_code string, description string, quantity int, price double, "
        "customer_id bigint, country string, total_amount double, invoice_day date"
    )

    def rows(self, lines_df: DataFrame) -> DataFrame:
        return prepare_sales(lines_df).select(*SALES_COLUMNS)
