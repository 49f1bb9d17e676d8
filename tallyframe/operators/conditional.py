"""Compute sums and exact distinct counts under multiple conditions in a single pass.

For each `count_distinct(when(condition, value))`, Spark replicates every row and shuffles the
values again. Here each value is shuffled once, with a flag for each condition any of its rows meets.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, grouping, when

from tallyframe.functions.columns import column, alias_columns, quoted


def conditional_totals(
    df: DataFrame,
    by: Sequence[str],
    conditions: Mapping[str, Column],
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return one row per group, with a `<measure>_<condition>` column for each combination.

    `sums` maps measure names to columns to sum. `distinct` maps measure names to columns whose
    distinct non-null values are counted, and must not be empty. If no row meets a condition, its
    counts are 0 and its sums are null.
    """
    flag_cols = {label: f"_meets_{i}" for i, label in enumerate(conditions)}
    distinct_cols = {measure: f"_member_{i}" for i, measure in enumerate(distinct)}
    sum_inputs = {
        f"{measure}_{label}": when(condition, column(source))
        for measure, source in sums.items()
        for label, condition in conditions.items()
    }
    # Null out the distinct columns of rows that meet no condition so they collapse map-side.
    meets_any = reduce(operator.or_, conditions.values())
    keys = [quoted(name) for name in by]
    flagged_df = df.select(
        *keys,
        *alias_columns(
            {
                distinct_cols[m]: when(meets_any, column(source))
                for m, source in distinct.items()
            }
        ),
        *alias_columns(
            {flag_cols[label]: condition for label, condition in conditions.items()}
        ),
        *alias_columns(sum_inputs),
    )

    # Every grouping set covers all rows, so sum only the first one to avoid double counting.
    is_first_grouping_set = grouping(next(iter(distinct_cols.values()))) == 0
    per_value_df = flagged_df.groupingSets(
        [[*keys, distinct_col] for distinct_col in distinct_cols.values()],
        *keys,
        *distinct_cols.values(),
    ).agg(
        *(bool_or(flag_col).alias(flag_col) for flag_col in flag_cols.values()),
        *(
            when(is_first_grouping_set, F.sum(quoted(name))).alias(name)
            for name in sum_inputs
        ),
    )
    counts = {
        f"{measure}_{label}": count(when(col(flag_col), col(distinct_col)))
        for measure, distinct_col in distinct_cols.items()
        for label, flag_col in flag_cols.items()
    }
    totals = {name: F.sum(quoted(name)) for name in sum_inputs}
    return per_value_df.groupBy(*keys).agg(
        *alias_columns(totals), *alias_columns(counts)
    )
