"""Run jobs and built-in queries from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.daily_metrics import DailyMetrics
from tallyframe.jobs.merged_exports import Export, merge_exports
from tallyframe.jobs.quarantine import run_quarantine
from tallyframe.jobs.register_reports import run_hero_power_join, run_hero_profile
from tallyframe.jobs.retail_report import run_retail_report
from tallyframe.jobs.sales_table import report_stored_sales, write_sales
from tallyframe.jobs.typed_tables import convert_export
from tallyframe.plans.catalog import all_queries
from tallyframe.retail.growth import GROWTH_METRICS
from tallyframe.session import build_session
from tallyframe.sources.archive import read_numbered_lines
from tallyframe.sources.invoice_csv import TIMESTAMP_FORMATS, stream_invoices
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS, stream_parquet
from tallyframe.storage.versioned import VersionedTable
from tallyframe.streaming.alerts import PriceAlerts
from tallyframe.streaming.ingest import InvoiceIngestJob, SalesIngestJob
from tallyframe.streaming.job import StreamJob
from tallyframe.streaming.reports import (
    DailySummaries,
    DeliveryAudit,
    LastPurchases,
    MonitoringReport,
    WeeklySales,
)

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame]

_ARGUMENTS = {
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "a query that `list` shows",
    },
    "data_dir": {"help": "folder of the Parquet tables"},
    "csv": {"help": "folder of CSV files"},
    "power_csv": {"help": "folder of the CSV files of powers"},
    "lines": {"help": "folder of invoice lines in Parquet"},
    "sales": {"help": "folder of the table that prepare-sales or merge-exports stored"},
    "exports": {
        "help": "JSON file that maps each export's name to its folder and columns"
    },
    "output": {"help": "folder for the results; use the same one to resume or rerun"},
    "--save-to": {"help": "store the whole result as a new version of this table"},
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "report date, YYYY-MM-DD",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last delivery to apply, YYYY-MM-DD",
    },
    "--fit-year": {
        "type": int,
        "required": True,
        "help": "year whose prices count as normal",
    },
    "--race": {"default": "Cyborg", "help": "race whose heroes are listed"},
    "--times": {
        "choices": TIMESTAMP_FORMATS,
        "default": "any",
        "help": "forms of time to accept",
    },
    "--year": {"type": int, "required": True, "help": "year of the basket report"},
    "--rank-by": {
        "choices": GROWTH_METRICS,
        "help": "give only the growth list of this measure",
    },
    "--compact": {
        "action": "store_true",
        "help": "shuffle the lines to write fewer files",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes'; else stop when done"
    },
}
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(build_session(args.master), args).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **_ARGUMENTS[argument_name])
    return parser


def _command(name: str, *argument_names: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, argument_names
        return handler

    return register


@_command("query", "name", "data_dir", "--save-to")
def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a data directory."""
    result = all_queries()[args.name](spark, args.data_dir)
    return VersionedTable(spark, args.save_to).write(result) if args.save_to else result


@_command("retail-report", "csv", "output", "--as-of", "--times")
def _retail_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and clean an invoice export, and write all retail reports."""
    return run_retail_report(spark, args.csv, args.as_of, args.output, args.times)[
        "headlines"
    ]


@_command("hero-profile", "csv", "output", "--race")
def _hero_profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a hero export and write the reports."""
    return run_hero_profile(spark, args.csv, args.output, args.race)["overview"]


@_command("hero-powers", "csv", "power_csv", "output")
def _hero_powers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join a hero export to a power export and write the result."""
    joined = run_hero_power_join(spark, args.csv, args.power_csv)
    return VersionedTable(spark, args.output).write(joined)


@_command("validate", "csv", "output", "--times")
def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine the malformed lines of an invoice export and count them per file."""
    return run_quarantine(
        read_numbered_lines(spark, args.csv), args.output, args.times
    )["file_counts"]


@_command("prepare-sales", "lines", "output", "--compact")
def _prepare_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write cleaned invoice lines with their amounts, partitioned by month."""
    return write_sales(spark.read.parquet(args.lines), args.output, args.compact)


@_command("sales-report", "sales", "output", "--year", "--as-of", "--rank-by")
def _sales_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the basket and growth reports, reading only the required monthly partitions."""
    metrics = [args.rank_by] if args.rank_by else GROWTH_METRICS
    report = report_stored_sales(spark, args.sales, args.year, args.as_of, metrics)
    return VersionedTable(spark, args.output).write(report)


@_command("merge-exports", "exports", "output")
def _merge_exports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge invoice exports with different column names into one sales table."""
    export_configs = json.loads(Path(args.exports).read_text(encoding="utf-8"))
    exports = {name: Export(**config) for name, config in export_configs.items()}
    return merge_exports(spark, exports, args.output)


@_command("convert", "csv", "output")
def _convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert any CSV export to a typed table and profile its columns."""
    return convert_export(spark, args.csv, args.output).orderBy("field_no")


@_command("daily-metrics", "lines", "output", "--through")
def _daily_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new deliveries into the daily metrics table."""
    metrics = DailyMetrics(spark, args.output)
    metrics.apply(spark.read.parquet(args.lines), args.through)
    return metrics.read()


@_command("load-invoices", "csv", "output", "--times", "--every")
def _load_invoices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append records from new invoice files to a typed table."""
    return _run_streaming_job(InvoiceIngestJob(spark, args.output), args)


@_command("load-sales", "csv", "output", "--times", "--every")
def _load_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the lines of new invoice files, compute their amounts and append them to a table."""
    return _run_streaming_job(SalesIngestJob(spark, args.output), args)


@_command("follow-monitoring", "lines", "output", "--as-of", "--every")
def _stream_monitoring(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update the monitoring report."""
    return _run_streaming_job(MonitoringReport(spark, args.output, args.as_of), args)


@_command("follow-summaries", "lines", "output", "--as-of", "--every")
def _stream_summaries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update daily summaries and estimate the monitoring report for any date."""
    summaries = DailySummaries(spark, args.output)
    _run_streaming_job(summaries, args)
    return summaries.report(args.as_of)


@_command("follow-weeks", "lines", "output", "--every")
def _stream_weekly_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update weekly sales per country."""
    return _run_streaming_job(WeeklySales(spark, args.output), args)


@_command("follow-customers", "lines", "output", "--every")
def _stream_last_purchases(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update each customer's last purchase."""
    return _run_streaming_job(LastPurchases(spark, args.output), args)


@_command("follow-deliveries", "lines", "output", "--every")
def _stream_cleaning_audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update the cleaning audit for each delivery."""
    return _run_streaming_job(DeliveryAudit(spark, args.output), args)


@_command("follow-prices", "lines", "output", "--fit-year", "--every")
def _stream_price_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Raise alerts for lines priced outside their product's normal range."""
    alerts = PriceAlerts(spark, args.output, args.fit_year)
    alerts.fit(spark.read.parquet(args.lines))
    return _run_streaming_job(alerts, args)


def _run_streaming_job(job: StreamJob, args: Arguments) -> DataFrame:
    if "csv" in args:
        lines = stream_invoices(job.spark, args.csv, args.times)
    else:
        lines = stream_parquet(job.spark, args.lines, INVOICE_LINE_COLUMNS)
    job.start(lines, args.every).awaitTermination()
    return job.read()
