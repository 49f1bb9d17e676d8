"""Column-level profiling for any DataFrame. Each profile scans its input once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnull,
    lit,
    spark_partition_id,
    stack,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyframe.functions.columns import (
    column,
    alias_columns,
    quoted,
    unique_column_name,
)
from tallyframe.functions.missing import DASH, NULL_TEXT, SENTINEL
from tallyframe.functions.sketches import distinct_sketch
from tallyframe.operators.literals import pad_positions

Aggregate = Callable[[Column], Column]

_NUM_SKETCH_SHARDS = 512
_MISSING_COUNT_COLUMNS = (
    "null_count",
    "nan_count",
    "sentinel_count",
    "dash_count",
    "null_text_count",
)


def value_counts(df: DataFrame, *by: str) -> DataFrame:
    """Return the `row_count` of each combination of values, including nulls."""
    return df.groupBy(*map(quoted, by)).agg(count("*").alias("row_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with each column's SQL NULL count, under the original column name."""
    return df.agg(*(count_if(isnull(quoted(name))).alias(name) for name in df.columns))


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Return one row with the exact number of distinct non-null values in each column."""
    non_null_df = _value_counts(df).filter("is_filled")
    position = col("position")
    return non_null_df.agg(
        *(count_if(position == i).alias(name) for i, name in enumerate(df.columns))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, exact cardinality, and top value count and share.

    `top_share` indicates how skewed a join or window keyed on that column would be.
    """
    is_not_null = col("is_filled")
    occurrences = col("occurrences")
    top_count = F.max(when(is_not_null, occurrences).otherwise(0))
    return (
        pad_positions(_value_counts(df), "position", len(df.columns))
        .groupBy(lit(df.columns)[col("position")].alias("column_name"))
        .agg(
            F.sum(when(~is_not_null, occurrences).otherwise(0)).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            top_count.alias("top_count"),
            try_divide(top_count, F.sum(occurrences)).alias("top_share"),
        )
    )


def approx_cardinality_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact `value_count` and HyperLogLog `distinct_estimate`.

    Each task emits one small sketch per column, so no raw values are shuffled.
    """
    sketches_df = sketch_columns(df, distinct_sketch, hll_union_agg)
    return sketches_df.withColumn(
        "distinct_estimate", hll_sketch_estimate("sketch")
    ).drop("sketch")


def missing_value_profile(df: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Return one row per column with a count per missing-value marker and their combined share."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        checks = {"null_count": value.isNull()}
        if isinstance(field.dataType, NumericType):
            checks |= {"nan_count": isnan(value), "sentinel_count": value == sentinel}
        elif isinstance(field.dataType, StringType):
            checks |= {
                "dash_count": value == DASH,
                "null_text_count": value == NULL_TEXT,
            }
        counts = {
            name: count_if(checks.get(name, lit(False)))
            for name in _MISSING_COUNT_COLUMNS
        }
        return {**counts, "row_count": count("*")}

    missing_share = try_divide(expr(" + ".join(_MISSING_COUNT_COLUMNS)), "row_count")
    return (
        aggregate_columns(df, build_aggs)
        .withColumn("missing_share", missing_share)
        .drop("row_count")
    )


def find_spelling_variants(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Find strings that differ from a more frequent one only in case, padding or Unicode form.

    Grouping compares strings exactly, so each variant splits a group. Returns `column_name`,
    `spelling`, its `row_count` and the most frequent `usual_spelling`, breaking ties by sort order.
    """
    unpivoted_df = df.select(*map(quoted, names)).unpivot(
        [], None, "column_name", "spelling"
    )
    variant_window = Window.partitionBy(
        "column_name", collate(trim("spelling"), "UNICODE_CI")
    )
    canonical = first("spelling").over(
        variant_window.orderBy(desc("row_count"), "spelling")
    )
    counts_df = value_counts(unpivoted_df, "column_name", "spelling")
    return counts_df.withColumn("usual_spelling", canonical).filter(
        "spelling != usual_spelling"
    )


def aggregate_columns(
    df: DataFrame, build_aggs: Callable[[StructField], dict[str, Column]]
) -> DataFrame:
    """Return one row per column with `column_name` and its aggregates, even if `df` is empty."""
    column_structs = [
        struct(lit(field.name).alias("column_name"), *alias_columns(build_aggs(field)))
        for field in df.schema
    ]
    return df.agg(array(*column_structs).alias("columns")).select(inline("columns"))


def sketch_columns(
    df: DataFrame, sketch_fn: Aggregate, merge_fn: Aggregate
) -> DataFrame:
    """Return one row per column with `column_name`, `value_count` and a `sketch` of its values.

    Each task produces its own sketch, and on a large table there are too many for a single task
    to merge, so they are merged in two stages.
    """
    shard_col = unique_column_name("shard", df.columns)
    partial_aggs = {
        name: struct(
            count(column(name)).alias("size"), sketch_fn(column(name)).alias("sketch")
        )
        for name in df.columns
    }
    shards = df.groupBy((spark_partition_id() % _NUM_SKETCH_SHARDS).alias(shard_col))

    def build_aggs(field: StructField) -> dict[str, Column]:
        summary = column(field.name)
        return {
            "value_count": zeroifnull(F.sum(summary["size"])),
            "sketch": merge_fn(summary["sketch"]),
        }

    return aggregate_columns(
        shards.agg(*alias_columns(partial_aggs)).drop(shard_col), build_aggs
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return `is_filled` and `occurrences` for each column `position` and distinct value.

    Values are stacked into one column per data type to preserve their types. One `count_distinct`
    per column would expand each shuffled row to the full table width; these rows stay narrow.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"slot_{i}" for i in range(len(data_types))]
    stack_args = []
    for position, field in enumerate(df.schema):
        stack_args.append(lit(position))
        stack_args += [
            column(field.name) if field.dataType == dtype else lit(None)
            for dtype in data_types
        ]
    stacked_df = df.select(
        stack(lit(len(df.columns)), *stack_args).alias("position", *value_cols)
    )
    is_not_null = expr(
        " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols)
    )
    return (
        stacked_df.groupBy("position", *value_cols)
        .agg(count("*").alias("occurrences"))
        .select("position", is_not_null.alias("is_filled"), "occurrences")
    )
