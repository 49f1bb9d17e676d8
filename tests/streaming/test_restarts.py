"""Test that streaming results are independent of arrival order, batching, restarts and replays."""

import os
import random
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.plans import exports, streams
from tallyframe.plans.inputs import BASE_YEAR, REPORT_DATE, load_lines, load_sales
from tallyframe.retail.customers import with_recency
from tallyframe.retail.monitoring import monitoring_report
from tallyframe.sources.invoice_csv import stream_invoices
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS, stream_parquet
from tallyframe.streaming.alerts import PriceAlerts
from tallyframe.streaming.ingest import InvoiceIngestJob, SalesIngestJob
from tallyframe.streaming.reports import (
    DailySummaries,
    DeliveryAudit,
    LastPurchases,
    MonitoringReport,
    WeeklySales,
)
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_rows_equal

NUM_INPUT_FILES = 4


class LandingFolder:
    """A landing folder that receives edge-case invoice lines, randomly split across files."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder
        self._rows = odd_tables.invoice_lines()
        random.Random(4).shuffle(self._rows)

    def receive(self, *parts):
        for part in parts:
            path = self._folder / f"{part}.parquet"
            odd_tables.write_table(
                path, "invoice_lines", self._rows[part::NUM_INPUT_FILES]
            )

    def stream(self):
        folder = str(self._folder)
        return stream_parquet(
            self._spark, folder, INVOICE_LINE_COLUMNS, maxFilesPerTrigger="1"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


def inject_failure_after_write(job):
    """Make the job fail after writing a batch but before Spark commits it, forcing a replay."""
    original_store = job.store

    def store_and_fail(changes, batch_id):
        original_store(changes, batch_id)
        raise OSError("stopped")

    job.store = store_and_fail
    return job


def run_with_restarts(job_factory, inbox):
    """Process all lines over four runs, including one that fails and one with no new data."""
    inbox.receive(0)
    job_factory().catch_up(inbox.stream())
    inbox.receive(1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        inject_failure_after_write(job_factory()).catch_up(inbox.stream())
    inbox.receive(2, 3)
    job_factory().catch_up(inbox.stream())
    job_factory().catch_up(inbox.stream())
    return job_factory()


def delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash just after the sink commits."""
    commits_dir = f"{job.folder}/checkpoint/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    os.remove(f"{commits_dir}/{last_batch_id}")
    os.remove(f"{commits_dir}/.{last_batch_id}.crc")


@pytest.mark.parametrize(
    "job_class, arguments, sql",
    [
        (DeliveryAudit, (), streams.STREAM_DELIVERY_AUDIT_SQL),
        (LastPurchases, (), streams.STREAM_CUSTOMER_RECENCY_SQL),
        (WeeklySales, (), streams.STREAM_WEEKLY_SALES_SQL),
        (MonitoringReport, (REPORT_DATE,), streams.STREAM_MONITORING_REPORT_SQL),
    ],
    ids=["deliveries", "customers", "weeks", "monitoring"],
)
def test_report_is_correct_after_failure_and_replay(
    spark, inbox, odd_dir, tmp_path, job_class, arguments, sql
):
    job = run_with_restarts(
        partial(job_class, spark, f"{tmp_path}/job", *arguments), inbox
    )
    result_df = job.read()
    if job_class is LastPurchases:
        result_df = with_recency(result_df, REPORT_DATE)
    assert_matches_sql(result_df, sql, odd_dir)


def test_summaries_match_batch_report_for_any_date_after_replay(
    spark, inbox, odd_dir, tmp_path
):
    job = run_with_restarts(partial(DailySummaries, spark, f"{tmp_path}/job"), inbox)
    for as_of in (date(2011, 1, 2), REPORT_DATE):
        assert_rows_equal(
            job.report(as_of), monitoring_report(load_sales(spark, odd_dir), as_of)
        )


def test_running_job_updates_table_and_uses_rocksdb_state_store(
    spark, inbox, odd_dir, tmp_path
):
    job = WeeklySales(spark, str(tmp_path / "job"))
    inbox.receive(0, 1)
    query = job.start(inbox.stream(), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert not job.read().isEmpty()
        inbox.receive(2, 3)
        query.processAllAvailable()
        metrics = query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert_matches_sql(job.read(), streams.STREAM_WEEKLY_SALES_SQL, odd_dir)
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_restart_preserves_outlier_bounds_and_emits_alerts_once(
    spark, inbox, odd_dir, tmp_path
):
    history_df = load_lines(spark, odd_dir)
    job = PriceAlerts(spark, str(tmp_path / "job"), BASE_YEAR)
    job.fit(history_df)
    inbox.receive(0, 1)
    job.catch_up(inbox.stream())
    delete_last_commit(job)

    restarted_job = PriceAlerts(spark, str(tmp_path / "job"), BASE_YEAR)
    restarted_job.fit(history_df.limit(0))
    inbox.receive(2, 3)
    restarted_job.catch_up(inbox.stream())
    assert not restarted_job.read().isEmpty()
    assert_matches_sql(restarted_job.read(), streams.STREAM_OUTLIER_ALERTS_SQL, odd_dir)


@pytest.mark.parametrize(
    "job_class, sql",
    [
        (
            InvoiceIngestJob,
            f"SELECT * EXCLUDE (file_id) FROM ({exports.INVOICE_CSV_LOAD_SQL})",
        ),
        (SalesIngestJob, exports.STREAM_CSV_CLEANING_SQL),
    ],
    ids=["invoices", "sales"],
)
def test_ingests_files_exactly_once_regardless_of_mtime(
    spark, odd_dir, tmp_path, job_class, sql
):
    folder = tmp_path / "inbox"
    folder.mkdir()
    job = job_class(spark, str(tmp_path / "job"))
    for part in range(2):
        file = folder / f"{part}.csv"
        records = odd_tables.invoice_records()[part::2]
        file.write_text(
            "\n".join([odd_tables.INVOICE_HEADER, *records]), encoding="utf-8"
        )
        if part:
            os.utime(file, (1, 1))
        job.catch_up(stream_invoices(spark, str(folder)))
        delete_last_commit(job)
        job.catch_up(stream_invoices(spark, str(folder)))
    assert_matches_sql(job.read().drop("source_file"), sql, odd_dir)
