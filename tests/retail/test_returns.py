"""Tests for matching returns to sales with edge-case data and skewed keys."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyframe.retail.cancellations import _repartition_transactions, match_returns
from tests.compare import assert_rows_equal, column_values, get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")

LINES_SCHEMA = (
    "invoice string, stock_code string, customer_id bigint, invoice_date timestamp_ntz, "
    "quantity int, price double"
)


def make_edge_case_lines():
    """Build invoice lines with nulls, ties, duplicates and skewed customer and product keys."""
    rng = random.Random(1)
    timestamps = [
        datetime(2010, 3, 1) + timedelta(hours=7 * step) for step in range(30)
    ]
    column_choices = [
        ["1", "10", "9", "C1", "é", "", None],
        ["A"] * 6 + ["a", "A ", "", None],
        [1] * 20 + [*range(20), None],
        [*timestamps, None],
        [3, 2, 1, 0, -1, None],
        [1.5] * 10 + [2.0, 0.0, -1.0, math.nan, None],
    ]
    lines = [tuple(map(rng.choice, column_choices)) for _ in range(2000)]
    return lines + lines[:200]


def reference_match_returns(lines):
    valid_lines = [
        line for line in lines if None not in (line[2], *line[4:]) and line[5] > 0
    ]
    sales = [line for line in valid_lines if line[4] > 0 and None not in line[1:4]]
    for line in (line for line in valid_lines if line[4] <= 0):
        ts = line[3]
        candidates = [
            sale for sale in sales if sale[1:3] == line[1:3] and ts and sale[3] <= ts
        ]
        sale = max(
            candidates,
            key=lambda row: (row[3], row[0] is not None, row[0]),
            default=None,
        )
        match = (
            (sale[0], sale[3], (ts.date() - sale[3].date()).days)
            if sale
            else (None,) * 3
        )
        yield (*line, *match)


def generate_lines(spark, customer="id % 1000", product="id % 997", minute="id"):
    return spark.range(60_000, numPartitions=4).selectExpr(
        "string(id) AS invoice",
        f"string({product}) AS stock_code",
        f"bigint({customer}) AS customer_id",
        f"timestampadd(MINUTE, {minute}, TIMESTAMP_NTZ '2010-01-01') AS invoice_date",
        "if(id % 49 = 0, -1, 1) AS quantity",
        "1.5D AS price",
    )


@pytest.mark.parametrize("options", [{}, {"rows_per_task": 100}, {"rows_per_task": 2}])
def test_match_returns_agrees_with_reference(table, options):
    lines = make_edge_case_lines()
    assert_rows_equal(
        match_returns(table(LINES_SCHEMA, lines), **options),
        reference_match_returns(lines),
    )


def test_handles_empty_sales_only_and_returns_only_input(table):
    sale, returned = (
        ("1", "A", 1, datetime(2010, 3, 1), quantity, 1.5) for quantity in (1, -1)
    )
    for lines in ([], [sale], [returned, returned]):
        assert_rows_equal(
            match_returns(table(LINES_SCHEMA, lines)), reference_match_returns(lines)
        )


@pytest.mark.parametrize(
    "customer", ["id % 1000", "if(id % 3 = 0, 7, id % 1000)", "id % 20"]
)
def test_sales_are_shuffled_once(spark, customer):
    plan = get_physical_plan(match_returns(generate_lines(spark, customer)))
    # The other two shuffles involve only the returns and their matches.
    assert plan.count("hashpartitioning(") == 3
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "hot",
    [
        {},
        {
            "product": "if(id % 3 = 0, 7, id % 997)",
            "minute": "if(id % 3 = 0, id % 7, id)",
        },
    ],
)
def test_hot_keys_do_not_cause_partition_skew(spark, hot):
    lines_df = generate_lines(spark, "if(id % 3 = 0, 7, id % 1000)", **hot)
    txn_df = lines_df.withColumn("is_return", col("quantity") <= 0).drop(
        "quantity", "price"
    )
    partitioned_df = _repartition_transactions(txn_df, rows_per_task=5000)
    partition_sizes = column_values(
        partitioned_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
