"""Small edge-case datasets for all tables. All rows, including malformed ones, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyframe.sources.tables import POWERS, TABLES

NAN = float("nan")
COMPOSED = "C\N{LATIN SMALL LETTER O WITH CIRCUMFLEX}te"
DECOMPOSED = "Co\N{COMBINING CIRCUMFLEX ACCENT}te"
# These two sort differently by code point than by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ("\N{WRAPPED PRESENT}", "\N{FULLWIDTH YEN SIGN}")

INVOICE_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)
HERO_HEADER = "Hero ID,name,Gender,Eye color,Race,Height,Publisher,Alignment,Weight"
POWER_HEADER = ",".join(
    ["hero_names", *(power.replace("_", " ").title() for power in POWERS)]
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Start dates and exclusive end dates of the years, half-years and windows used by the reports.
_PERIOD_START_DATES = (
    "2009-12-06 2010-01-01 2010-12-10 2011-01-01 2011-06-10 "
    "2011-11-13 2011-11-27 2011-12-01 2011-12-04 2011-12-11"
)


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]
) -> str:
    """Write every table to `data_dir`. Tables missing from `rows_by_table` are written empty."""
    for table_name in TABLES:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def all_rows() -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    return {
        "invoice_lines": invoice_lines(),
        "heroes": heroes(),
        "hero_powers": hero_powers(),
        "invoice_csv": make_archive_rows(INVOICE_HEADER, invoice_records()),
        "hero_csv": make_archive_rows(HERO_HEADER, HERO_RECORDS),
        "power_csv": make_archive_rows(POWER_HEADER, POWER_RECORDS),
        "value_bands": VALUE_BANDS,
        "weight_cuts": WEIGHT_CUTS,
        "report_periods": REPORT_PERIODS,
    }


def invoice_lines() -> list[tuple]:
    """Return lines of invoices that span customers, countries and period boundaries.

    A third of the rows are duplicates of a single line.
    """
    choice = random.Random(1).choice
    period_starts = [datetime.fromisoformat(day) for day in _PERIOD_START_DATES.split()]
    timestamps = period_starts + [
        start - timedelta(minutes=1) for start in period_starts
    ]
    timestamps += [
        datetime(2010, 3, 14, 2, 30),
        datetime(2008, 2, 29),
        datetime(2012, 1, 2),
        None,
    ]
    prices = [
        0.5,
        1.0,
        1.0,
        2.5,
        2.5,
        2.5,
        4.75,
        0.001,
        27.0,
        900.0,
        0.0,
        -0.0,
        -1.0,
        NAN,
        None,
    ]
    countries = [
        "North",
        "North",
        "North",
        "north",
        "North ",
        COMPOSED,
        DECOMPOSED,
        "",
        "-",
        None,
    ]
    rows = [
        (
            choice(
                ["", "C7", "c8", "A9", *HIGH_CODE_POINT_CHARS, *map(str, range(60))]
            ),
            choice(["00118", "118", "118a", "118A", "POST"]),
            choice(["MUG", "mug ", "", "null", "-", None]),
            choice([1, 1, 2, 2, 6, 12, 12, 13, 48, 1000, 1001, 0, -3, None]),
            choice(timestamps),
            choice(prices),
            choice([*range(1, 25), 2**62, None, None]),
            choice(countries),
            choice(
                [
                    date(2010, 1, 2),
                    date(2011, 10, 31),
                    date(2011, 11, 1),
                    date(2011, 12, 12),
                ]
            ),
        )
        for _ in range(500)
    ]
    late_arrival_date = date(2011, 12, 20)
    march_ts = datetime(2011, 3, 1, 9)
    september_ts = datetime(2011, 9, 1, 9)
    rows += [
        ("T1", "SOLO", "tie", 1, march_ts, 0.1, 31, "Twin A", late_arrival_date),
        ("T2", "TWIN", "tie", 3, september_ts, 100.1, 31, "Twin A", late_arrival_date),
        ("T3", "TWIN", "tie", 3, march_ts, 0.1, 32, "Twin B", late_arrival_date),
        ("T4", "TWIN", "tie", 9, september_ts, 100.1, 32, "Twin B", late_arrival_date),
        ("U1", "118", "undated", 1, None, 1.0, 33, "Never dated", late_arrival_date),
        (
            "V1",
            "118",
            "old",
            1,
            datetime(2009, 12, 1),
            1.0,
            34,
            "Long gone",
            late_arrival_date,
        ),
        (
            "C1",
            "118",
            "extreme",
            -(2**31),
            march_ts,
            1.0,
            35,
            "Only returns",
            date(2011, 12, 21),
        ),
    ]
    duplicate_row = (
        "HOT",
        "118",
        "MUG",
        2,
        datetime(2011, 12, 5, 10),
        2.5,
        1,
        "North",
        date(2011, 12, 6),
    )
    return rows + [duplicate_row] * 250 + [(*duplicate_row[:-1], late_arrival_date)]


def heroes() -> list[tuple]:
    """Return hero rows with every missing-value marker and weights at band and threshold edges."""
    choice = random.Random(2).choice
    edge_case_strings = ["-", "null", "NULL", "", "a-b", None]
    races = [
        "Human",
        "Human",
        "Cyborg",
        "cyborg",
        "Cyborg ",
        *edge_case_strings,
        *(r for r, _ in WEIGHT_CUTS),
    ]
    weights = [
        -150.0,
        -100.0,
        -99.0,
        -99.0,
        -0.0,
        0.0,
        0.001,
        50.0,
        112.25,
        112.26,
        1000.0,
    ]
    weights += [100.0, 100.0, 120.0, 130.0, 150.0, 150.0, 999.99, NAN, None]
    rows = [
        (
            hero_id,
            choice(
                ["Drifter"] * 20
                + [f"Hero {i}" for i in range(60)]
                + [COMPOSED, "", None]
            ),
            choice(["Male", "Female", *edge_case_strings]),
            choice(["red", *edge_case_strings]),
            choice(races),
            choice([-99.0, 0.0, 120.0, 165.0, 190.0, 192.0, 240.0, 500.0, NAN, None]),
            None,
            choice(["good", *edge_case_strings]),
            choice(weights),
        )
        for hero_id in range(-100, 100)
    ]
    return rows + [(500, "Ghost", None, None, "Weightless", None, None, None, -99.0)]


def hero_powers() -> list[tuple]:
    """Return power rows with duplicate, unmatched and null names. No hero has the last power."""
    choice = random.Random(3).choice
    names = [
        "Drifter",
        "drifter",
        DECOMPOSED,
        "",
        None,
        *(f"Hero {i}" for i in range(20, 80)),
    ]
    rows = [
        (
            choice(names),
            *(choice([True, False, False, None]) for _ in POWERS[1:]),
            False,
        )
        for _ in range(90)
    ]
    return (
        rows
        + rows[:5]
        + [(name, *[True] * 11, None) for name in ("Drifter", "Drifter", None)]
    )


def csv_line(fields: Sequence[str]) -> str:
    """Format fields as a CSV line, quoting only those that contain a comma or a quote."""
    quoted = ('"' + field.replace('"', '""') + '"' for field in fields)
    return ",".join(
        q if {",", '"'} & set(field) else field for field, q in zip(fields, quoted)
    )


def make_archive_rows(header: str, records: Sequence[str]) -> list[tuple]:
    """Return archive rows with the records split across three files, plus a header-only file."""
    lines_by_file = {7: records[0::3], 3: records[1::3], 2**40: records[2::3], 9: []}
    return [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def invoice_records() -> list[str]:
    """Return valid edge-case CSV lines, then malformed lines that each target one type of error."""
    valid_lines = [
        '1,00118,"MUG, 9""",2,3/14/2010 2:30,2.5,12.0,"North, Upper"',
        '1,00118,"MUG, 9""",2,3/14/2010 2:30,2.5,12.0,"North, Upper"',
        '2,118, back\\slash ,1,12/31/2010 23:59,.5,12,"ends in \\"',
        '#3,118,"",2147483647,06/09/2011 23:59,3.,9007199254740993.0,North',
        "4,118,null,3,6/10/2011 0:0,1,007,North",
        ",118,no invoice,3,7/1/2010 0:00,1,13,Anonymous",
        ",118,no invoice,3,1/1/2011 0:00,1,13,Anonymous",
        ",118,no invoice,6,7/1/2011 0:00,1,13,Anonymous",
        "5,118,-,1,12/10/2011 23:59,1.25,14,",
        "6,118,later,1,12/11/2011 0:00,1.25,14,North",
        "7,118,undated,1,,1.25,15,Never dated",
        "C8,118,return,-1,1/1/2011 9:00,-0.5,15,North",
        f'9,118,"{"long, " * 2000}",1,11/13/2011 0:00,1,16,North',
        ",,,,,,,",
    ]
    invalid_quantities = [
        "12 pcs",
        "1.5",
        "2147483648",
        "+1",
        " 1",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    invalid_timestamps = ["2/29/2011 9:00", "25/11/2011 9:15", "3/4/2010 24:00"]
    invalid_timestamps += ["3/4/10 9:00", "2010-03-04 09:00"]
    invalid_prices = ["£3.10", "1e3", "NaN", "1d", "-"]
    invalid_customer_ids = ["guest", "12.5", "-12", "9223372036854775808"]
    malformed_lines = [
        *(
            f"20,118,MUG,{quantity},1/1/2011 9:00,tbc,12,North"
            for quantity in invalid_quantities
        ),
        *(f"21,118,MUG,1,{timestamp},1,12,North" for timestamp in invalid_timestamps),
        *(f"22,118,MUG,1,1/1/2011 9:00,{price},12,North" for price in invalid_prices),
        *(
            f"23,118,MUG,1,1/1/2011 9:00,1,{customer_id},North"
            for customer_id in invalid_customer_ids
        ),
        "24,118",
        "25,118,MUG,1,1/1/2011 9:00,1,12",
        "26,118,MUG,1,1/1/2011 9:00,1,12,North,checked",
        "27,118,MUG, LARGE,1,1/1/2011 9:00,1,12,North",
        INVOICE_HEADER,
    ]
    return [*valid_lines, "", "   ", *malformed_lines]


HERO_RECORDS = [
    "1,007,Male,red,Cyborg,180,Press,good,100",
    '2,"Doe, Jr.",-,null,Cyborg,-99.0,Press,bad,-99.0',
    "3,,Female,,Human,1.5e2,Press,good,",
    "4,007,Male,red,cyborg,tall,Press,good,heavy",
    "five,7,Male,red,-,170,Press,good,250.5,checked",
    "6,Short,Male",
    "",
    "1,007,Male,red,Cyborg,180,Press,good,100",
]
POWER_RECORDS = [
    "007," + ",".join(["True", "FALSE"] * 6),
    "007," + ",".join(["false", ""] * 6) + ",checked",
    '"Doe, Jr.",TRUE,yes,1',
    "," + ",".join(["True"] * 12),
    "Nobody," + ",".join(["True"] * 12),
]
VALUE_BANDS = [
    *(
        (scheme, lower, upper, label)
        for scheme in ("height", "price")
        for lower, upper, label in [
            (-100.0, 0.0, "below zero"),
            (0.0, 1.0, "small"),
            (1.0, 5.0, "medium"),
            (2.5, 192.0, "overlapping"),
            (190.0, 240.0, "twice"),
            (190.0, 240.0, "twice"),
            (900.0, float("inf"), "small"),
            (20.0, 170.0, None),
            (170.0, 160.0, "backwards"),
            (240.0, None, "open"),
            (None, 1.0, "open"),
            (0.0, NAN, "not a number"),
        ]
    ),
    ("Height", 0.0, 1000.0, "other scheme"),
    (None, 0.0, 1000.0, "no scheme"),
]
WEIGHT_CUTS = [
    ("Human", "[150, 0, 112.25, 150]"),
    ("-", " [ -99 ,\n1.5e2 ] "),
    ("Empty", "[]"),
    ("Absent", None),
    ("Round", "(1, 2)"),
    ("Unclosed", "[1, 2"),
    ("Holed", "[1, null]"),
    ("Quoted", '["1", "NaN"]'),
    ("Trailing", "[1] x"),
    ("Bare", "5"),
]
REPORT_PERIODS = [
    ("2010", date(2010, 1, 1), date(2010, 12, 31)),
    ("2010 again", date(2010, 1, 1), date(2010, 12, 31)),
    ("winter", date(2010, 12, 10), date(2011, 3, 1)),
    ("one day", date(2011, 12, 10), date(2011, 12, 10)),
    ("always", date(1900, 1, 1), date(9999, 12, 31)),
    ("quiet", date(2005, 1, 1), date(2005, 1, 31)),
    ("backwards", date(2011, 1, 1), date(2010, 12, 31)),
    ("open", date(2011, 1, 1), None),
    ("no start", None, date(2011, 1, 1)),
]
