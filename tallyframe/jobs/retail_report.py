"""End-to-end retail reporting job, from invoice CSV files to report tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.jobs.delivery import write_reports
from tallyframe.operators.profiling import null_profile
from tallyframe.retail.baskets import basket_size
from tallyframe.retail.customers import average_recency
from tallyframe.retail.growth import growth_ranking, period_growth
from tallyframe.retail.lines import prepare_sales
from tallyframe.retail.monitoring import monitoring_report
from tallyframe.retail.quality import cleaning_audit, suspect_lines
from tallyframe.sources.invoice_csv import FIELDS, read_invoices
from tallyframe.storage.scratch import materialize


def run_retail_report(
    spark: SparkSession,
    input_dir: str,
    as_of: date,
    output_dir: str,
    timestamp_format: str = "any",
) -> dict[str, DataFrame]:
    """Validate and clean the export, and write these reports under `output_dir`:

    - `null_profile`, `suspect_lines` and `cleaning_audit`, computed on the raw lines;
    - `basket_size`, for the last full calendar year before `as_of`;
    - `growth_ranking`, with the half-year ranks by sales and by basket size;
    - `monitoring` and `average_recency`;
    - `headlines`, a per-country summary of key metrics from the previous four reports.

    The CSV files are parsed once. Every report then reads the columns it needs from Parquet.
    See `sources.invoice_csv.read_invoices` for the supported timestamp formats.
    """
    lines = materialize(
        read_invoices(spark, input_dir, timestamp_format), "invoice-lines"
    )
    sales = prepare_sales(lines)
    basket_year = as_of.year - 1
    reports = write_reports(
        {
            "null_profile": null_profile(lines.select(*FIELDS)),
            "suspect_lines": suspect_lines(lines),
            "cleaning_audit": cleaning_audit(lines),
            "basket_size": basket_size(sales, basket_year),
            "growth_ranking": growth_ranking(period_growth(sales, as_of)),
            "monitoring": monitoring_report(sales, as_of),
            "average_recency": average_recency(sales, as_of),
        },
        output_dir,
    )
    return reports | write_reports(
        {"headlines": _build_country_summary(reports, basket_year)}, output_dir
    )


def _build_country_summary(
    reports: Mapping[str, DataFrame], basket_year: int
) -> DataFrame:
    """Combine the key metrics into one row per country.

    A union followed by an aggregation preserves the null country, which an equi-join would drop.
    """
    metric_dfs = [
        reports["basket_size"].selectExpr(
            "country", f"basket_size AS basket_size_{basket_year}"
        ),
        reports["growth_ranking"].select(
            "country", "sales_growth", "basket_size_growth"
        ),
        reports["monitoring"].select("country", "customers_4w", "sales_ytd"),
        reports["average_recency"],
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined_df.columns if name != "country"
    ]
    return combined_df.groupBy("country").agg(*agg_exprs)
