"""Compare invoice loading and validation with a Python reference on random synthetic records."""

import random
from datetime import datetime

import pytest

from tallyframe.sources.archive import read_numbered_lines
from tallyframe.sources.invoice_csv import FIELDS, find_malformed_lines, read_invoices
from tests.compare import assert_rows_equal
from tests.odd_tables import INVOICE_HEADER, csv_line


def is_digits(text):
    return text.isascii() and text.isdigit()


def read_quantity(text):
    if is_digits(text.removeprefix("-")) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def read_time(text):
    try:
        return datetime.strptime(text, "%m/%d/%Y %H:%M")
    except ValueError:
        return None


def read_price(text):
    return (
        float(text) if is_digits(text.removeprefix("-").replace(".", "", 1)) else None
    )


def read_customer(text):
    digits = text.removesuffix(".0")
    return int(digits) if is_digits(digits) and int(digits) < 2**63 else None


PARSERS = {
    "quantity": read_quantity,
    "invoice_date": read_time,
    "price": read_price,
    "customer_id": read_customer,
}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)

    def gen_str(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    def text():
        return gen_str("ab ,\"'\\#\t\0\N{LINE SEPARATOR}\N{WRAPPED PRESENT}", 5)

    def number():
        return rng.choice(
            [
                gen_str("0123456789", 11),
                gen_str("01-.+e ", 4),
                gen_str("9", 21),
                "12.0",
                "7",
            ]
        )

    def timestamp():
        month, day, hour, minute = map(rng.randrange, (14, 33, 26, 62))
        return f"{month}/{day}/{rng.choice([1900, 2000, 2010])} {hour}:{minute:02}"

    def record():
        fields = [
            text(),
            text(),
            text(),
            number(),
            timestamp(),
            number(),
            number(),
            text(),
            text(),
        ]
        return fields[: rng.choice([8] * 8 + [2, 5, 9])]

    return [record() for _ in range(3000)]


@pytest.fixture(scope="module")
def folder(records, tmp_path_factory):
    path = tmp_path_factory.mktemp("records")
    lines = [INVOICE_HEADER, *map(csv_line, records)]
    (path / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_parsed_fields_match_reference(spark, records, folder):
    expected = [
        [
            PARSERS.get(name, str)(text) if text else None
            for name, text in zip(FIELDS, padded)
        ]
        for padded in (record + [""] * len(FIELDS) for record in records)
    ]
    assert_rows_equal(read_invoices(spark, folder).select(*FIELDS), expected)


def test_reports_first_validation_error_per_line(spark, records, folder):
    expected = []
    for line_no, record in enumerate(records, start=2):
        errors = ["field_count"] if len(record) != len(FIELDS) else []
        errors += [
            name
            for name, text in zip(FIELDS, record)
            if text and PARSERS.get(name, str)(text) is None
        ]
        expected += [(line_no, error) for error in errors[:1]]
    malformed_df = find_malformed_lines(read_numbered_lines(spark, folder))
    assert_rows_equal(malformed_df.select("line_no", "reason"), expected)
