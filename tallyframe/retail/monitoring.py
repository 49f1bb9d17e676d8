"""The monitoring report: customers, sales and invoices over trailing weeks and the year to date."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
    trunc,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import alias_columns
from tallyframe.functions.dates import Period, trailing_weeks, week_end, year_to_date
from tallyframe.functions.sketches import distinct_sketch
from tallyframe.operators.conditional import conditional_totals
from tallyframe.operators.literals import inline_table
from tallyframe.operators.periods import totals_by_period

DEFAULT_WEEKS = (1, 2, 4)
MEASURES = ("customers", "sales", "invoices")
# Maps each distinct-count measure to the column it counts.
DISTINCT_MEASURES = {"customers": "customer_id", "invoices": "invoice"}
_SUM_MEASURES = {"sales": "total_amount"}
_NUM_SUMMARY_SHARDS = 32


def report_windows(
    as_of: date, weeks: Sequence[int] = DEFAULT_WEEKS
) -> dict[str, Period]:
    """Return the report periods keyed by column suffix: `1w`, `2w`, ... and `ytd`."""
    return {
        **{f"{n}w": trailing_weeks(as_of, n) for n in weeks},
        "ytd": year_to_date(as_of),
    }


def monitoring_report(
    sales: DataFrame,
    as_of: date,
    weeks: Sequence[int] = DEFAULT_WEEKS,
    by: str = "country",
) -> DataFrame:
    """Aggregate each measure by group and window, into columns such as `customers_4w`.

    Rows are sorted by `sales_ytd` descending. Groups with only old or undated sales get zeros.
    """
    predicates = _window_predicates(as_of, weeks)
    totals = conditional_totals(
        sales, [by], predicates, _SUM_MEASURES, DISTINCT_MEASURES
    )
    column_names = [
        f"{measure}_{suffix}" for measure in MEASURES for suffix in predicates
    ]
    measure_cols = [zeroifnull(name).alias(name) for name in column_names]
    return totals.select(by, *measure_cols).orderBy(desc("sales_ytd"), by)


def monitoring_history(
    sales: DataFrame,
    first: date,
    last: date,
    weeks: Sequence[int] = DEFAULT_WEEKS,
    by: str = "country",
) -> DataFrame:
    """Compute the monitoring report for weekly `as_of` dates from `first` through `last`.

    Every group appears on every date. The cost is largely independent of the number of dates.
    """
    dates = [
        first + timedelta(days=offset)
        for offset in range(0, (last - first).days + 1, 7)
    ]
    if not dates:
        raise ValueError(f"the first report date {first} lies after the last, {last}")
    periods = inline_table(
        sales.sparkSession,
        [
            (as_of, suffix, window.start, window.end)
            for as_of in dates
            for suffix, window in report_windows(as_of, weeks).items()
        ],
        "as_of date, window string, start_date date, end_date date",
    )
    # Windows align with week boundaries or 1 January, so dates between those boundaries can share
    # a bucket. This reduces a customer who buys daily to one row per week.
    day = col("invoice_day")
    bucket_start = greatest(date_sub(week_end(day, first), 6), trunc(day, "year"))
    totals = totals_by_period(
        sales.withColumn("stretch", bucket_start),
        periods,
        by=[by],
        day="stretch",
        sums=_SUM_MEASURES,
        distinct=DISTINCT_MEASURES,
    )
    date_sequence = sequence(lit(first), lit(last), expr("INTERVAL 7 DAYS"))
    date_spine = sales.select(by).distinct().withColumn("as_of", explode(date_sequence))
    padded = totals.unionByName(date_spine, allowMissingColumns=True)
    return pivot_windows(padded, ["as_of", by], report_windows(first, weeks))


def pivot_windows(
    totals: DataFrame, keys: Sequence[str], suffixes: Iterable[str]
) -> DataFrame:
    """Pivot on `window` into `<measure>_<suffix>` columns, filling missing values with 0."""
    predicates = {suffix: col("window") == suffix for suffix in suffixes}
    agg_exprs = {
        f"{measure}_{suffix}": zeroifnull(F.max(when(in_window, col(measure))))
        for measure in MEASURES
        for suffix, in_window in predicates.items()
    }
    return totals.groupBy(*keys).agg(*alias_columns(agg_exprs))


def daily_summaries(sales: DataFrame, by: str = "country") -> DataFrame:
    """Aggregate exact sales and HLL sketches of customers and invoices per group and day.

    Each row is at most about 32 KB. Undated sales also get a row, so their group stays in reports.
    """
    keys = [by, "invoice_day"]
    sketches = {
        measure: distinct_sketch(col(id_col))
        for measure, id_col in DISTINCT_MEASURES.items()
    }
    agg_exprs = alias_columns({"sales": F.sum("total_amount"), **sketches})
    if sales.isStreaming:
        return sales.groupBy(*keys).agg(*agg_exprs)
    # In batch mode every task may emit a sketch for the same hot key, so merge in two stages.
    shards = sales.groupBy(*keys, spark_partition_id() % _NUM_SUMMARY_SHARDS).agg(
        *agg_exprs
    )
    merged_sketches = {measure: hll_union_agg(measure) for measure in DISTINCT_MEASURES}
    return shards.groupBy(*keys).agg(
        *alias_columns({"sales": F.sum("sales"), **merged_sketches})
    )


def approx_monitoring_report(
    summaries: DataFrame,
    as_of: date,
    weeks: Sequence[int] = DEFAULT_WEEKS,
    by: str = "country",
) -> DataFrame:
    """Compute the monitoring report for any date using only the output of `daily_summaries`.

    Sales are exact. Customer and invoice counts are estimates with a standard error of about 0.8%.
    Multiple summaries for the same day, such as those from late-arriving data, are merged.
    """
    predicates = _window_predicates(as_of, weeks)

    def build_agg(measure: str, suffix: str) -> Column:
        window_value = when(predicates[suffix], col(measure))
        if measure == "sales":
            return zeroifnull(F.sum(window_value))
        return hll_sketch_estimate(hll_union_agg(window_value))

    agg_exprs = {
        f"{m}_{suffix}": build_agg(m, suffix) for m in MEASURES for suffix in predicates
    }
    return summaries.groupBy(by).agg(*alias_columns(agg_exprs))


def _window_predicates(as_of: date, weeks: Sequence[int]) -> dict[str, Column]:
    day = col("invoice_day")
    return {
        suffix: window.contains(day)
        for suffix, window in report_windows(as_of, weeks).items()
    }
