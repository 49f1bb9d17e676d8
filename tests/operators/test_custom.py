"""Tests for applying user-defined functions to rows and batches."""

import math

import pytest

from tallyframe.operators.custom import apply_function, map_batches
from tests.compare import assert_rows_equal, column_values


@pytest.fixture(autouse=True)
def tiny_batches(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})


def test_apply_function_skips_missing_values(table):
    df = table("`a.b` double", [4.0, None, math.nan, 9.0])
    result = apply_function(df, lambda x: math.isqrt(int(x)), ["a.b"], "y", "int")
    assert column_values(result, "y") == [2, None, None, 3]


def test_apply_function_passes_missing_values_when_requested(table):
    result = apply_function(
        table("x bigint", [2**62 + 1, None]), repr, ["x"], "y", "string", False
    )
    assert column_values(result, "y") == [str(2**62 + 1), "None"]


def test_apply_function_passes_arrays_as_python_lists(table):
    lists = [[1, 2], [], [3], [4, None], None, [5]]
    df = table("items array<int>, extra int", [(items, 9) for items in lists]).coalesce(
        1
    )
    result = apply_function(
        df, lambda items, extra: items + [extra], df.columns, "y", "array<int>"
    )
    assert column_values(result, "y") == [
        [1, 2, 9],
        [9],
        [3, 9],
        [4, None, 9],
        None,
        [5, 9],
    ]


def test_map_batches_can_change_row_count_and_schema(table):
    def repeat_rows(batches):
        for batch in batches:
            yield batch.loc[batch.index.repeat(batch["times"]), ["word"]]

    df = table("word string, times int", [("a", 2), ("b", 0), ("c", 1)])
    assert_rows_equal(
        map_batches(df, repeat_rows, "word string"), [("a",), ("a",), ("c",)]
    )
