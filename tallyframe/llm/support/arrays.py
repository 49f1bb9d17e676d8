"""Array column expressions that run in near-linear time in the array length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if lambdas in `body` reuse it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array (the cumulative sum by default).

    Appending to an array copies it, so a naive fold would be quadratic. This makes log2(n) passes
    instead, doubling the stride each time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def run_scan(array: Column) -> Column:
        last_step = length(F.bin(size(array))) - 1
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, run_scan)


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count - 1`, or null (which explodes to no rows) if there are none."""
    return when(count > 0, sequence(lit(0), count - 1))


def merge_intervals(intervals: Column) -> Column:
    """Merge overlapping `(start, end, ...)` structs, which must be sorted by start.

    Each merged interval takes its other fields from the first interval in the group.
    """

    def merge(spans: Column, max_ends: Column) -> Column:
        indices = transform(spans, lambda _, i: i)
        group_starts = F.filter(
            indices, lambda i: (i == 0) | (spans[i].start >= get(max_ends, i - 1))
        )

        def merge_group(start_index: Column, next_index: Column) -> Column:
            return spans[start_index].withField(
                "end", max_ends[coalesce(next_index, size(max_ends)) - 1]
            )

        return let(
            group_starts,
            lambda starts: transform(
                starts, lambda i, n: merge_group(i, get(starts, n + 1))
            ),
        )

    return let(
        intervals,
        lambda spans: let(
            prefix_scan(spans["end"], greatest), lambda max_ends: merge(spans, max_ends)
        ),
    )


def to_sorted_csv(values: Column) -> Column:
    """Return the distinct values as a comma-separated string, sorted lexicographically."""
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")
