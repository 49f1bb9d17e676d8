"""Tests for catalog queries on small tables with hand-computed expected results."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tallyframe.plans.catalog import all_queries
from tallyframe.sources.tables import POWERS
from tests import odd_tables
from tests.compare import assert_rows_equal

JANUARY = date(2010, 1, 1)
FEBRUARY = date(2010, 2, 1)
APRIL = date(2010, 4, 1)


def make_line(
    invoice,
    stock_code,
    quantity,
    timestamp,
    price,
    customer,
    country,
    loaded_on=date(2012, 1, 1),
):
    invoice_date = timestamp and datetime.fromisoformat(timestamp)
    return (
        invoice,
        stock_code,
        None,
        quantity,
        invoice_date,
        float(price),
        customer,
        country,
        loaded_on,
    )


def make_hero(hero_id, name, race, weight):
    return hero_id, name, None, None, race, None, None, None, weight


def make_power_record(name, *flags):
    return name, *flags, *[None] * (len(POWERS) - len(flags))


def to_float32(value):
    return float(np.float32(value))


LINES = [
    make_line("1", "A", 2, "2010-01-10 09:00", 5, 1, "X"),
    make_line("1", "A", 2, "2010-01-10 09:00", 5, 1, "X", date(2012, 1, 2)),
    make_line("1", "B", 1, "2010-01-11 00:05", 20, 1, "X"),
    make_line("2", "A", 4, "2010-01-20 12:00", 5, 2, "X"),
    make_line("3", "A", 4, "2010-02-05 12:00", 5, 1, "X"),
    make_line("3", "B", 2, "2010-02-05 12:00", 20, 1, "X"),
    make_line("4", "B", 6, "2010-04-01 12:00", 20, 2, "X"),
    make_line("5", "C", 7, "2010-02-01 12:00", 1, 3, None),
    make_line("5", "C", 9, "2010-02-01 13:00", 1, None, None),
    make_line("C6", "A", -1, "2010-02-04 12:00", 5, 1, "X"),
    make_line("c7", "A", 3, "2010-02-04 12:00", 2, None, "X"),
    make_line("8", "A", -2, "2010-02-09 12:00", 1, 3, None),
]
HEROES = [
    make_hero(1, "Ash", "-", 101.0),
    make_hero(2, "Ash", "Elf", 301.0),
    make_hero(3, "Bo", None, -99.0),
    make_hero(4, None, "Elf", None),
]
TABLES = {
    "invoice_lines": LINES,
    "heroes": HEROES,
    "hero_powers": [
        make_power_record("Ash", True, False),
        make_power_record("Ash", True, None),
        make_power_record("Bo", True, True),
        make_power_record(None, True, True, True),
    ],
    "value_bands": [("price", 2.0, 10.0, "low"), ("price", 5.0, 21.0, "high")],
    "invoice_csv": [
        (1, 1, odd_tables.INVOICE_HEADER),
        (1, 2, "1,A,MUG,1,1/2/2010 9:00,1.5,12,X"),
        (1, 3, ""),
        (1, 4, "1,A,MUG,one,1/2/2010 9:00,1.5,12,X"),
        (1, 5, "1,A"),
        (2, 1, odd_tables.INVOICE_HEADER),
    ],
}
EXPECTED = {
    "cancellation_check": [("X", 9, 1, 1, 0, 11.0), (None, 3, 0, 0, 1, 0.0)],
    "monthly_net_sales": [
        ("X", JANUARY, 60.0, 0.0, 60.0),
        ("X", FEBRUARY, 60.0, 5.0, 55.0),
        ("X", APRIL, 120.0, 0.0, 120.0),
        (None, FEBRUARY, 7.0, 2.0, 5.0),
    ],
    "repeated_lines_report": [("X", 7, 240.0, 1, 10.0), (None, 1, 7.0, 0, 0.0)],
    "invoice_consistency_check": [("1", 3, 1, 1, 2), ("5", 2, 2, 1, 1)],
    "monthly_basket_size": [
        ("X", JANUARY, 60.0, 2, 30.0, None, None),
        ("X", FEBRUARY, 60.0, 1, 60.0, 30.0, 1.0),
        ("X", APRIL, 120.0, 1, 120.0, None, None),
        (None, FEBRUARY, 7.0, 1, 7.0, None, None),
    ],
    "basket_size_trend": [("X", 3, 70.0, 30.0, 0.0), (None, 1, 7.0, None, None)],
    "basket_quantiles_by_country": [
        ("X", 4, 20.0, 40.0, 60.0, 120.0),
        (None, 1, 7.0, 7.0, 7.0, 7.0),
    ],
    "sales_by_price_band": [
        ("X", "low", 4, 60.0, 3),
        ("X", "high", 7, 240.0, 4),
        (None, None, 1, 7.0, 1),
    ],
    # With three customers, the quintile cut points fall at sorted positions 1, 2, 2, 3 and 3,
    # so the ranks are 0, 1 and 3.
    "customer_rfm_scores": [
        (1, 673, 2, 100.0, 4, 2, 2),
        (2, 618, 2, 140.0, 5, 2, 4),
        (3, 677, 1, 7.0, 2, 1, 1),
    ],
    "cohort_retention": [
        (JANUARY, 0, 2, 2, 1.0, 60.0),
        (JANUARY, 1, 2, 1, 0.5, 60.0),
        (JANUARY, 3, 2, 1, 0.5, 120.0),
        (FEBRUARY, 0, 1, 1, 1.0, 7.0),
    ],
    "return_matching": [
        (
            "C6",
            "A",
            1,
            datetime(2010, 2, 4, 12),
            -1,
            5.0,
            "1",
            datetime(2010, 1, 10, 9),
            25,
        ),
        ("8", "A", 3, datetime(2010, 2, 9, 12), -2, 1.0, None, None, None),
    ],
    "products_bought_together": [("A", "B", 2, 3, 3, 0.4, 2 / 3, 2 / 3, 10 / 9)],
    "weight_summary": [
        ("raw", 3, -99.0, 301.0, 101.0, 303.0, 200.0, 101.0),
        ("valid", 2, 101.0, 301.0, 201.0, 402.0, 100 * math.sqrt(2), 101.0),
    ],
    "weight_stats_by_power": [
        ("gliding", 3, 2, 101.0, 301.0, 201.0, 402.0, 100 * math.sqrt(2)),
        ("night_sight", 1, 0, *[None] * 5),
        *((name, 0, 0, *[None] * 5) for name in POWERS[2:]),
    ],
    "hero_feature_run": [
        (*HEROES[0], "null", 101.0, to_float32(45.8136), 0.0, 0.505),
        (*HEROES[1], "Elf", 301.0, to_float32(136.5336), 1.0, 1.505),
        (*HEROES[2], None, -99.0, to_float32(-44.9064), 0.0, -0.495),
        (*HEROES[3], "Elf", -99.0, None, 0.0, None),
    ],
    "invoice_csv_file_counts": [(1, 1, 2), (2, 0, 0)],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, tiny_dir, name):
    assert_rows_equal(all_queries()[name](spark, tiny_dir), EXPECTED[name])


def test_growth_is_attributed_by_customer_status(spark, tmp_path):
    purchases = [
        *[(1, "2010-12-10", 10), (1, "2011-06-10", 30)],
        *[(2, "2011-06-09", 30), (2, "2011-12-11", 99)],
        *[(3, "2010-12-09", 99), (3, "2011-12-10", 4)],
        *[(4, None, 99), (4, "2011-07-01", 8), (5, "2010-01-01", 99)],
    ]
    rows = [
        make_line("1", "A", 1, day, price, customer, "X")
        for customer, day, price in purchases
    ]
    rows.append(make_line("2", "A", 1, "2011-07-01", 5, 1, None))
    data_dir = odd_tables.write_data_folder(tmp_path, {"invoice_lines": rows})
    expected = [
        ("X", "retained", 1, 10.0, 30.0, 0.5),
        ("X", "lost", 1, 30.0, 0.0, -0.75),
        ("X", "regained", 1, 0.0, 4.0, 0.1),
        ("X", "new", 1, 0.0, 8.0, 0.2),
        (None, "new", 1, 0.0, 5.0, None),
    ]
    assert_rows_equal(all_queries()["growth_drivers"](spark, data_dir), expected)
