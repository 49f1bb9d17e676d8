"""Sums and exact distinct counts over many overlapping periods in a single pass.

Joining rows to every matching period before counting distinct values would shuffle each value once
per period. Instead, a value is counted on its first active day in the period: the day with no
previous active day on or after the period's start. Rows are pre-aggregated by group, day and
previous day, and only that table, whose size is bounded by the calendar, is joined to the periods.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    grouping_id,
    lag,
    unix_date,
    when,
)

from tallyframe.operators.joins import range_join


def totals_by_period(
    df: DataFrame,
    periods_df: DataFrame,
    by: Sequence[str],
    day: str,
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Aggregate rows by group and period, omitting combinations with no rows.

    `periods_df` has inclusive `start_date` and `end_date` bounds; its other columns identify the
    period and are passed through to the result. A period with reversed or null bounds matches no
    rows. `sums` and `distinct` map output columns to the source column to sum or to count the
    distinct non-null values of; `distinct` must not be empty.
    """
    distinct_cols = list(distinct.values())
    active_days_df = (
        df.filter(col(day).isNotNull())
        .groupingSets(
            [[*by, day, source_col] for source_col in distinct_cols],
            *by,
            day,
            *distinct_cols,
        )
        .agg(
            grouping_id().alias("_member_kind"),
            # Every grouping set covers all rows, so sum in only one to avoid double counting.
            *(
                when(grouping(distinct_cols[0]) == 0, F.sum(source_col)).alias(name)
                for name, source_col in sums.items()
            ),
        )
    )
    activity_window = Window.partitionBy(*by, "_member_kind", *distinct_cols).orderBy(
        day
    )
    daily_totals_df = (
        active_days_df.withColumn("_previous_day", lag(day).over(activity_window))
        .groupBy(*by, unix_date(day).alias("_day"), "_previous_day")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(count(source_col).alias(name) for name, source_col in distinct.items()),
        )
    )
    ranges_df = periods_df.withColumns(
        {"_first": unix_date("start_date"), "_after": unix_date("end_date") + 1}
    )
    is_first_in_period = expr("_previous_day IS NULL OR _previous_day < start_date")
    return (
        range_join(daily_totals_df, "_day", ranges_df, "_first", "_after", "inner")
        .groupBy(*periods_df.drop("start_date", "end_date").columns, *by)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                F.sum(when(is_first_in_period, col(name)).otherwise(0)).alias(name)
                for name in distinct
            ),
        )
    )
