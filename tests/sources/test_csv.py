"""Tests for CSV parsing, type inference, archiving and validation. Malformed data is synthetic."""

import itertools
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyframe.functions.columns import to_ddl
from tallyframe.sources import archive, csv_files, invoice_csv
from tallyframe.sources.inference import infer_types
from tallyframe.sources.tables import ARCHIVE_COLUMNS
from tallyframe.streaming.ingest import InvoiceIngestJob
from tests.compare import assert_rows_equal, column_values, get_physical_plan
from tests.odd_tables import INVOICE_HEADER, csv_line

ARCHIVE_SCHEMA = to_ddl(ARCHIVE_COLUMNS)


def test_fields_with_special_characters_round_trip(spark, tmp_path):
    alphabet = 'a," \\#\0'
    values = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    records = [(value, str(i), value) for i, value in enumerate(values)]
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["first,i,last", *map(csv_line, records)])
    )
    expected = [(first or None, i, last or None) for first, i, last in records]

    assert_rows_equal(csv_files.read_fields(spark, str(tmp_path)), expected)
    lines_df = archive.filter_records(archive.read_numbered_lines(spark, str(tmp_path)))
    record_col = csv_files.split_fields(col("raw_line"), ["first", "i", "last"])
    assert_rows_equal(lines_df.select(record_col.alias("r")).select("r.*"), expected)
    assert lines_df.filter(~archive.has_field_count(col("raw_line"), 3)).isEmpty()


def test_type_inference_considers_every_value(table):
    cases = {
        ("TRUE", "false"): "boolean",
        ("+1", "-2147483648"): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "12.0"): "double",
        ("-.5", "1E-3"): "double",
        ("2010-03-14 02:30:00", None): "timestamp",
        ("2010-03-14 02:30:00", "2011-02-29 00:00:00"): "string",
        ("1", "true"): "string",
        ("1", " 2"): "string",
        ("1.5", "NaN"): "string",
        (None, None): "string",
    }
    raw_df = table(
        ", ".join(f"c{i} string" for i in range(len(cases))), list(zip(*cases))
    )
    inferred_types = column_values(
        infer_types(raw_df).orderBy("field_no"), "inferred_type"
    )
    assert inferred_types == list(cases.values())


def test_read_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Item ID;a.b;Seen\n1;2;2010-01-02 03:04:05\n")
    (tmp_path / "b.csv").write_text("Item ID;a.b;Seen\n2;2.5\n")
    inferred_df = csv_files.read_csv(spark, str(tmp_path), sep=";")
    assert inferred_df.dtypes == [
        ("Item ID", "int"),
        ("a.b", "double"),
        ("Seen", "timestamp_ntz"),
    ]
    assert_rows_equal(
        inferred_df, [(1, 2.0, datetime(2010, 1, 2, 3, 4, 5)), (2, 2.5, None)]
    )
    explicit_df = csv_files.read_csv(
        spark, str(tmp_path), {"id": "string", "n": "int"}, sep=";"
    )
    assert_rows_equal(explicit_df, [("1", 2), ("2", None)])


def test_read_export_enforces_required_columns_and_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",Name,Skin color,Weight\n0,007,red,heavy\n1,8,blue,70\n"
    )
    export_df = csv_files.read_export(
        spark, str(tmp_path), {"name": "string", "weight": "double"}
    )
    assert export_df.columns == ["c0", "name", "skin_color", "weight"]
    assert_rows_equal(export_df, [(0, "007", "red", None), (1, "8", "blue", 70.0)])
    with pytest.raises(ValueError, match="lacks the columns .'race'."):
        csv_files.read_export(spark, str(tmp_path), {"race": "string"})


def test_colliding_column_names_are_not_normalized(spark, tmp_path):
    (tmp_path / "a.csv").write_text("X-Ray,X Ray,%,Eye color\n1,2,3,red\n")
    export_df = csv_files.read_export(spark, str(tmp_path))
    assert export_df.first().asDict() == {
        "X-Ray": 1,
        "X Ray": 2,
        "%": 3,
        "eye_color": "red",
    }


@pytest.mark.parametrize("others", [[], ["12.0"], ["12.0", "x"]])
def test_bigint_precision_is_preserved_regardless_of_other_rows(
    spark, tmp_path, others
):
    (tmp_path / "a.csv").write_text("\n".join(["id", "9007199254740993", *others]))
    export_df = csv_files.read_export(spark, str(tmp_path), layout={"id": "bigint"})
    assert_rows_equal(export_df, [(9007199254740993,)] + [(None,)] * len(others))
    assert "Scan csv" not in get_physical_plan(export_df)
    assert (
        str(csv_files.read_csv(spark, str(tmp_path)).first().id) == "9007199254740993"
    )


@pytest.mark.parametrize(
    "times, read", [("any", [1, 1]), ("iso", [1, 0]), ("month-first", [0, 1])]
)
def test_read_invoices_parses_selected_timestamp_formats(spark, tmp_path, times, read):
    records = [
        f"1,2,MUG,3,{ts},4,5.0,X" for ts in ("2009-12-01 07:45:00", "12/1/2009 7:45")
    ]
    (tmp_path / "a.csv").write_text("\r\n".join([INVOICE_HEADER, *records, ""]))
    invoices_df = invoice_csv.read_invoices(spark, str(tmp_path), times).drop(
        "source_file"
    )
    timestamps = [
        datetime(2009, 12, 1, 7, 45) if is_parsed else None for is_parsed in read
    ]
    assert_rows_equal(
        invoices_df, [("1", "2", "MUG", 3, ts, 4.0, 5, "X") for ts in timestamps]
    )


def test_ingestion_handles_wide_lines_and_carriage_returns(spark, table, tmp_path):
    trailing_fields = "1,3/7/2010 9:05,1.5,12,UK"
    lines = [
        INVOICE_HEADER + ",x" * 30_000,
        f'1,A,"a,""b",{trailing_fields}' + ',"x"' * 21_000,
        f"2,A,{'é' * 5000},{trailing_fields}" + "," * 100_000,
        f'3,A,"a\rb",{trailing_fields}',
        f"4,A,a\rb,{trailing_fields}\r",
    ]
    archive_df = table(ARCHIVE_SCHEMA, [(1, *line) for line in enumerate(lines, 1)])
    folder = f"{tmp_path}/in"
    archive.restore_files(archive_df, folder)
    job = InvoiceIngestJob(spark, f"{tmp_path}/load")
    job.catch_up(invoice_csv.stream_invoices(spark, folder))

    expected = [("1", 'a,"b', "UK"), ("2", "é" * 5000, "UK"), ("3", "a\rb", "UK")]
    for loaded_df in (invoice_csv.read_invoices(spark, folder), job.read()):
        actual_df = loaded_df.filter("customer_id = 12").select(
            "invoice", "description", "country"
        )
        assert_rows_equal(actual_df, [*expected, ("4", "a\rb", "UK\r")])
    for df in (archive_df, archive.read_numbered_lines(spark, folder)):
        malformed_df = invoice_csv.find_malformed_lines(df).select(
            "line_no", "raw_line", "reason"
        )
        assert_rows_equal(
            malformed_df, [(2, lines[1], "field_count"), (3, lines[2], "field_count")]
        )


def test_wide_lines_with_malformed_quotes_yield_one_row_each(spark, tmp_path):
    prefixes = ["".join(chars) for chars in itertools.product('a," ', repeat=6)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["a,b", *(p + ",x" * 1500 for p in prefixes)])
    )
    assert len(csv_files.read_fields(spark, str(tmp_path)).collect()) == len(prefixes)


def test_dialect_options_are_passed_to_reader(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("é,b\n'1,2',NA\n".encode("latin-1"))
    options = {"quote": "'", "nullValue": "NA", "encoding": "ISO-8859-1"}
    row = csv_files.read_fields(spark, str(tmp_path), **options).first()
    assert row.asDict() == {"é": "1,2", "b": None}


def test_restore_splits_large_file_and_repeats_header(table, tmp_path):
    lines = [(5, n, "id" if n == 1 else str(n)) for n in range(8, 0, -1)]
    archive.restore_files(
        table(ARCHIVE_SCHEMA, lines), str(tmp_path / "out"), lines_per_part=3
    )
    parts = [
        path.read_text() for path in sorted(tmp_path.glob("out/file_id=5/*/*.txt"))
    ]
    assert parts == ["id\n2\n3\n4\n", "id\n5\n6\n7\n", "id\n8\n"]


@pytest.mark.parametrize("header", [[], [(1, 1, " ")]])
def test_restore_preserves_records_when_header_is_missing(
    spark, table, tmp_path, header
):
    folder = str(tmp_path / "out")
    archive.restore_files(table(ARCHIVE_SCHEMA, [*header, (1, 2, "kept")]), folder)
    assert_rows_equal(csv_files.read_fields(spark, folder, ["x"]), [("kept",)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    sizes = {"long": 400, "short": 2, "tiny": 1}
    for name, size in sizes.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, size + 1))
        )
    lines_df = archive.read_numbered_lines(spark, str(tmp_path))
    expected = [
        (n, f"{name} {n}") for name, size in sizes.items() for n in range(1, size + 1)
    ]
    assert_rows_equal(lines_df.select("line_no", "raw_line"), expected)
    assert lines_df.select("file_id").distinct().count() == 3


def test_validation_flags_malformed_quotes_and_parses_each_line_once(table, tmp_path):
    descriptions = ['"unclosed', 'stray " quote', '"closed" early', '"sound ""one"""']
    lines = [
        (1, n, f"1,2,{text},3,,4,5,X") for n, text in enumerate(descriptions, start=2)
    ]
    malformed_df = invoice_csv.find_malformed_lines(
        table(ARCHIVE_SCHEMA, lines).repartition(2)
    )
    assert get_physical_plan(malformed_df).count("from_csv(") == 1
    assert_rows_equal(malformed_df, [(*line, "field_count") for line in lines[:3]])
