"""End-to-end tests for every CLI command, from argument parsing to printed output."""

import json

import pytest

from tallyframe.cli import main
from tallyframe.jobs.sales_table import write_sales
from tallyframe.plans.catalog import all_queries
from tests import odd_tables


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory, odd_dir):
    root = tmp_path_factory.mktemp("inputs")
    exports = {
        "invoices": [odd_tables.INVOICE_HEADER, *odd_tables.invoice_records()],
        "heroes": [odd_tables.HERO_HEADER, *odd_tables.HERO_RECORDS],
        "powers": [odd_tables.POWER_HEADER, *odd_tables.POWER_RECORDS],
    }
    for name, lines in exports.items():
        (root / name).mkdir()
        (root / name / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    odd_tables.write_table(
        root / "lines/0.parquet", "invoice_lines", odd_tables.invoice_lines()
    )
    write_sales(spark.read.parquet(f"{root}/lines"), f"{root}/sales")
    (root / "exports").write_text(json.dumps({"shop": {"folder": f"{root}/invoices"}}))
    names = [*exports, "lines", "sales", "exports"]
    return {"data": odd_dir, **{name: root / name for name in names}}


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command, shown",
    [
        ("query race_counts {data} --save-to {out}", "Cyborg"),
        ("retail-report {invoices} {out} --as-of 2011-12-10", "North, Upper"),
        ("hero-profile {heroes} {out} --race Human", "human_count"),
        ("hero-powers {heroes} {powers} {out}", "night_sight"),
        ("validate {invoices} {out}", "export.csv"),
        ("prepare-sales {lines} {out} --compact", "invoice_month"),
        (
            "sales-report {sales} {out} --year 2010 --as-of 2011-12-10 --rank-by sales",
            "_growth",
        ),
        ("merge-exports {exports} {out}", "shop"),
        ("convert {powers} {out}", "Night Sight"),
        ("daily-metrics {lines} {out} --through 2011-11-30", "customer_count"),
        ("load-invoices {invoices} {out}", "export.csv"),
        ("load-sales {invoices} {out}", "total_amount"),
        ("follow-monitoring {lines} {out} --as-of 2011-12-10", "Long gone"),
        ("follow-summaries {lines} {out} --as-of 2011-12-10", "customers_ytd"),
        ("follow-weeks {lines} {out}", "week_end"),
        ("follow-customers {lines} {out}", "last_purchase_date"),
        ("follow-deliveries {lines} {out}", "2011-12-21"),
        ("follow-prices {lines} {out} --fit-year 2010", "900.0"),
    ],
    ids=lambda text: text.split()[0],
)
def test_command(inputs, tmp_path, capsys, command, shown):
    main([arg.format(**inputs, out=tmp_path) for arg in command.split()])
    assert shown in capsys.readouterr().out
    assert any(tmp_path.rglob("*.parquet"))


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())
    assert all(line.endswith((".", "?")) for line in lines)
