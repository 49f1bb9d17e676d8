"""Test that incremental daily metrics match a full recompute, even if runs are split or fail."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tallyframe.functions.columns import to_ddl
from tallyframe.jobs.daily_metrics import DailyMetrics
from tallyframe.plans.inputs import load_lines
from tallyframe.plans.monitoring import DAILY_METRICS_UPSERT_SQL
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS
from tallyframe.storage.folders import Folder
from tallyframe.storage.versioned import KeyedTable
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def lines(spark, odd_dir):
    return load_lines(spark, odd_dir)


def test_backfills_missed_delivery_and_is_idempotent(spark, lines, odd_dir, tmp_path):
    missed_date = date(2011, 10, 31)
    metrics = DailyMetrics(spark, str(tmp_path))
    metrics.apply(lines.filter(col("loaded_on") != missed_date))
    assert metrics.apply(lines) == [missed_date]
    files = set(tmp_path.rglob("*"))
    assert metrics.apply(lines) == []
    assert set(tmp_path.rglob("*")) == files
    assert set(metrics.applied_deliveries()) == {
        row.loaded_on for row in lines.collect()
    }
    assert_matches_sql(metrics.read(), DAILY_METRICS_UPSERT_SQL, odd_dir)


@pytest.mark.parametrize("stopped_in", ["visits", "metrics", "deliveries"])
def test_failed_run_leaves_metrics_unchanged(
    spark, lines, odd_dir, tmp_path, monkeypatch, stopped_in
):
    metrics = DailyMetrics(spark, str(tmp_path))
    metrics.apply(lines, through=date(2011, 10, 31))
    before = metrics.read().collect()
    original_create_text = Folder.create_text

    def fail_before_commit(folder, name, text):
        if Path(folder.path).name == stopped_in:
            raise OSError("stopped")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", fail_before_commit)
        metrics.apply(lines, through=date(2011, 12, 6))
    assert_rows_equal(metrics.read(), before)

    restarted = DailyMetrics(spark, str(tmp_path))
    restarted.apply(lines)
    assert_matches_sql(restarted.read(), DAILY_METRICS_UPSERT_SQL, odd_dir)


def test_incremental_run_reads_only_affected_partitions(
    spark, table, tmp_path, monkeypatch
):
    sale_and_load_days = [
        ("01-05", 1),
        ("02-05", 1),
        ("03-05", 2),
        ("02-06", 3),
        ("02-05", 4),
    ]
    rows = [
        (
            "1",
            "A",
            None,
            1,
            datetime.fromisoformat(f"2010-{sold_on}"),
            2.0,
            7,
            "X",
            date(2010, 4, day),
        )
        for sold_on, day in sale_and_load_days
    ]
    lines = table(to_ddl(INVOICE_LINE_COLUMNS), rows)
    metrics = DailyMetrics(spark, str(tmp_path))
    for day in (1, 2, 3):
        metrics.apply(lines, through=date(2010, 4, day))
    scanned_partitions = []
    original_upsert = KeyedTable.upsert

    def spy_upsert(target, changes, version):
        scanned_partitions.extend(
            Path(path).parts[-3:-1] for path in changes.inputFiles()
        )
        original_upsert(target, changes, version)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    metrics.apply(lines)
    runs = [f"version-{run:010d}-attempt-000" for run in (0, 3)]
    assert set(scanned_partitions) == {
        (run, "invoice_month=2010-02-01") for run in runs
    }
    assert_rows_equal(
        metrics.read().filter("line_count = 2"), [(date(2010, 2, 5), "X", 2, 4.0, 1, 1)]
    )


def test_rejects_lines_with_null_load_date(spark, lines, tmp_path):
    invalid_df = lines.withColumn("loaded_on", expr("date(null)"))
    with pytest.raises(ValueError, match="no loaded_on"):
        DailyMetrics(spark, str(tmp_path)).apply(invalid_df)
