"""Tests for exports with unknown or differing schemas. All records are synthetic."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyframe.jobs.merged_exports import Export, merge_exports
from tallyframe.jobs.sales_table import read_sales
from tallyframe.jobs.typed_tables import convert_export
from tallyframe.plans.exports import EXPORTS, hero_csv_scan, inferred_tables_run
from tallyframe.storage.versioned import VersionedTable
from tests.compare import assert_rows_equal
from tests.jobs.test_stored_results import write_export

PARSERS = {"int": int, "bigint": int, "double": float, "boolean": str.lower}


def test_infers_lossless_types_and_preserves_headers(spark, tmp_path):
    records = [
        "1,9007199254740993,9007199254740992,9007199254740993,TRUE,2010-01-02 03:04:05,,-0.0",
        "+1,12.0,12.0,12,true,,,0,extra",
        "-99",
    ]
    input_dir = write_export(
        tmp_path / "in", 'n,"id, long",N,,a.b,When,none,zero', records
    )
    assert_rows_equal(
        convert_export(spark, input_dir, f"{tmp_path}/out"),
        [
            (1, "n", "int", 3, 0, 2, -99.0, 1.0),
            (2, "id, long", "string", 2, 1, 2, None, None),
            (3, "N", "double", 2, 1, 2, 12.0, 2.0**53),
            (4, "", "bigint", 2, 1, 2, 12.0, 2.0**53),
            (5, "a.b", "boolean", 2, 1, 1, None, None),
            (6, "When", "timestamp", 1, 2, 1, None, None),
            (7, "none", "string", 0, 3, 0, None, None),
            (8, "zero", "double", 2, 1, 1, 0.0, 0.0),
        ],
    )
    row = VersionedTable(spark, f"{tmp_path}/out").read().dropna(subset="When").first()
    assert row[:6] == (
        1,
        str(2**53 + 1),
        2.0**53,
        2**53 + 1,
        True,
        datetime(2010, 1, 2, 3, 4, 5),
    )


def test_header_only_export_preserves_columns(spark, tmp_path):
    profile = convert_export(
        spark, write_export(tmp_path / "in", "a", []), f"{tmp_path}/out"
    )
    assert_rows_equal(profile, [(1, "a", "string", 0, 0, 0, None, None)])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_stored_profiles_match_python_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = inferred_tables_run(spark, data_dir).orderBy("field_no").collect()
    for export in EXPORTS:
        lines = (
            pq.read_table(f"{data_dir}/{export}.parquet").sort_by("file_id").to_pylist()
        )
        headers = csv.reader(line["raw_line"] for line in lines if line["line_no"] == 1)
        data_lines = [line["raw_line"] for line in lines if line["line_no"] > 1]
        records = list(csv.reader(filter(str.strip, data_lines)))
        export_profile = [row for row in profiles if row.feed == export]
        assert [row.column_name for row in export_profile] == next(headers, [])
        for i, row in enumerate(export_profile):
            parse = PARSERS.get(row.stored_type, str)
            values = [
                parse(record[i]) for record in records if len(record) > i and record[i]
            ]
            min_max = (
                (min(values), max(values)) if parse in (int, float) else (None, None)
            )
            assert row[4:] == (
                len(values),
                len(records) - len(values),
                len(set(values)),
                *min_max,
            )


def test_hero_csv_scan_infers_schema(spark, sample_dir, odd_dir, empty_dir):
    types = dict(hero_csv_scan(spark, sample_dir).dtypes)
    assert (types["hero_id"], types["eye_color"], types["weight"]) == (
        "int",
        "string",
        "double",
    )
    malformed_df = hero_csv_scan(spark, odd_dir)
    assert (
        malformed_df.count() == 7
        and malformed_df.filter("hero_id = 'five'").first().weight == "250.5"
    )
    assert hero_csv_scan(spark, empty_dir).collect() == []


def test_merges_exports_with_different_headers_and_timestamp_formats(spark, tmp_path):
    standard_records = [
        "1,A,MUG,2,3/7/2010 9:05,1.5,12.0,X",
        "2,A,MUG,1,2010-03-08 09:05:00,4,12,X",
    ]
    custom_records = [
        "X,2010-04-01 00:00:00,ignored,7,3,2,9",
        "X,soon,,7,1,1,9",
        "X,4/1/2010 0:00,,,3,2,9",
    ]
    column_mapping = {
        "country": "Land",
        "invoice_date": "When",
        "customer_id": "Who",
        "price": "Each",
        "quantity": "N",
        "invoice": "No",
    }
    custom_dir = write_export(
        tmp_path / "other", "Land,When,x,Who,Each,N,No", custom_records
    )
    exports = {
        "usual": Export(
            write_export(tmp_path / "usual", "any header", standard_records)
        ),
        "other": Export(custom_dir, column_mapping),
    }
    expected = [
        ("usual", "X", date(2010, 3, 1), 2, 7.0, 2, 1),
        ("other", "X", date(2010, 4, 1), 1, 6.0, 1, 1),
        ("other", "X", None, 1, 1.0, 1, 1),
    ]
    assert_rows_equal(merge_exports(spark, exports, f"{tmp_path}/out"), expected)
    assert read_sales(spark, f"{tmp_path}/out").count() == 4
    with pytest.raises(ValueError, match="lacks the columns"):
        merge_exports(
            spark,
            {"x": Export(exports["usual"].folder, column_mapping)},
            f"{tmp_path}/out",
        )
