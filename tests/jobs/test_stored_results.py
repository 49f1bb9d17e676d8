"""Tests for the persisted outputs of batch jobs."""

from datetime import date

from pyspark.sql.functions import lit

from tallyframe.functions.dates import Period
from tallyframe.jobs import models
from tallyframe.jobs.delivery import read_report
from tallyframe.jobs.register_reports import run_hero_profile
from tallyframe.jobs.retail_report import run_retail_report
from tallyframe.jobs.sales_table import read_sales, report_stored_sales, write_sales
from tallyframe.plans.inputs import load_lines, load_sales
from tallyframe.plans.invoice_lines import PREPARED_SALES_TABLE_SQL
from tallyframe.retail.baskets import period_metrics
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.odd_tables import HERO_HEADER, HERO_RECORDS, INVOICE_HEADER


def write_export(folder, header, records):
    folder.mkdir()
    (folder / "export.csv").write_text("\n".join([header, *records]))
    return str(folder)


def test_retail_reports_are_relative_to_report_date(spark, tmp_path):
    records = [
        "1,A,MUG,2,9/1/2020 9:00,5,1.0,X",
        "2,A,MUG,3,6/28/2021 9:00,10,1,X",
        "C3,A,,-1,6/29/2021 9:00,0,,X",
    ]
    input_dir = write_export(tmp_path / "in", INVOICE_HEADER, records)
    output_dir = str(tmp_path / "out")
    run_retail_report(spark, input_dir, date(2021, 6, 30), output_dir)
    expected = {
        "null_profile": (0, 0, 1, 0, 0, 0, 1, 0),
        "cleaning_audit": (3, 2, 1),
        "basket_size": ("X", 10.0, 1, 10.0),
        "growth_ranking": ("X", 2.0, 2.0, 1, 1),
        "monitoring": ("X", 1, 1, 1, 1, 30.0, 30.0, 30.0, 30.0, 1, 1, 1, 1),
        "average_recency": ("X", 2.0),
        "headlines": ("X", 10.0, 2.0, 2.0, 1, 30.0, 2.0),
    }
    for name, row in expected.items():
        assert_rows_equal(read_report(spark, output_dir, name), [row])
    assert "basket_size_2020" in read_report(spark, output_dir, "headlines").columns
    suspect_df = read_report(spark, output_dir, "suspect_lines").select(
        "reason", "invoice"
    )
    assert_rows_equal(suspect_df, [("quantity", "C3"), ("price", "C3")])


def test_hero_profile_produces_all_reports(spark, tmp_path):
    input_dir = write_export(tmp_path / "in", HERO_HEADER, HERO_RECORDS)
    reports = run_hero_profile(spark, input_dir, str(tmp_path / "out"))
    assert tuple(reports["overview"].first())[:4] == (7, 4, 3, 3)
    race_counts = [("Cyborg", 3), ("Human", 1), ("cyborg", 1), ("-", 1), (None, 1)]
    assert_rows_equal(reports["race_counts"], race_counts)
    assert_rows_equal(
        reports["heroes_of_race"].select("name"), [("007",), ("007",), ("Doe, Jr.",)]
    )
    assert_rows_equal(
        reports["missing_weights"].select("name"), [(None,), ("007",), ("Short",)]
    )
    assert tuple(reports["cardinality"].first()) == (6, 4, 3, 2, 4, 5, 1, 2, 3)
    group_counts = reports["weight_by_group"].groupBy("grouped_by").count()
    assert_rows_equal(group_counts, [("race", 5), ("gender", 3)])
    assert reports["known_weight_stats"].first().min_weight == 100
    histogram = reports["known_weight_histogram"].orderBy("bin").collect()
    assert [row.row_count for row in histogram] == [2, *[0] * 9, 1]


def test_sales_write_is_partitioned_by_month_and_idempotent(spark, odd_dir, tmp_path):
    path = str(tmp_path)
    write_sales(load_lines(spark, odd_dir), path)
    write_sales(load_lines(spark, odd_dir), path, compact=True)
    assert_matches_sql(read_sales(spark, path), PREPARED_SALES_TABLE_SQL, odd_dir)
    assert any(tmp_path.glob("*/*/version-*/invoice_month=2011-12-01"))

    period = Period(date(2011, 6, 10), date(2011, 11, 13))
    pruned_df = read_sales(spark, path, period)
    assert "PartitionFilters: [isnotnull(invoice_month" in get_physical_plan(pruned_df)
    assert_rows_equal(
        period_metrics(pruned_df, period),
        period_metrics(load_sales(spark, odd_dir), period),
    )


def test_stored_models_apply_without_training_data(spark, table, tmp_path):
    train_df = table("x double", [2.0, 4.0, 6.0])
    test_df = table("x double", [100.0, None])
    models.StoredScaler(spark, f"{tmp_path}/scaler").fit(train_df, ["x"])
    models.StoredFences(spark, f"{tmp_path}/fences").fit(train_df, ["x"])
    models.StoredQuantileCuts(spark, f"{tmp_path}/cuts").fit(train_df, "x", parts=2)

    scaled_df = models.StoredScaler(spark, f"{tmp_path}/scaler").apply(test_df)
    assert_rows_equal(scaled_df, [(100.0, 50.0, 48.0), (None, None, None)])
    fences = models.StoredFences(spark, f"{tmp_path}/fences")
    assert_rows_equal(fences.read(), [("x", 2.0, 6.0, -4.0, 12.0)])
    assert_rows_equal(fences.apply(test_df), [(100.0, 1), (None, None)])
    cuts = models.StoredQuantileCuts(spark, f"{tmp_path}/cuts")
    assert_rows_equal(cuts.apply(test_df, "x"), [(100.0, 2), (None, None)])
    drift = cuts.drift(test_df, "x", {"n": lit(True)})
    assert_rows_equal(drift, [(0, 4.0, 0), (1, 6.0, 0), (2, None, 1)])


def test_stored_reports_prune_month_partitions(spark, odd_dir, tmp_path):
    write_sales(load_lines(spark, odd_dir), str(tmp_path))
    args = spark, str(tmp_path), 2011, date(2011, 12, 10), ["basket_size"]
    before = report_stored_sales(*args).collect()
    assert {row.report for row in before} == {"basket_size", "basket_size_growth"}

    required_prefixes = ("invoice_month=2010-12", "invoice_month=2011")
    pruned_files = [
        p
        for p in tmp_path.rglob("*.parquet")
        if not p.parent.name.startswith(required_prefixes)
    ]
    for path in pruned_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    assert pruned_files
    assert_rows_equal(report_stored_sales(*args), before)
