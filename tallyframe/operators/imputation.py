"""Impute missing values from statistics of the observed values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, stack, when

from tallyframe.functions.columns import column, unique_column_name
from tallyframe.functions.missing import SENTINEL, known_or_null
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.quantiles import grouped_quantiles
from tallyframe.storage.scratch import checkpoint


def impute_group_median(
    df: DataFrame, input_col: str, by: str, sentinel: float = SENTINEL
) -> DataFrame:
    """Impute null, NaN and sentinel values, adding `filled_<input_col>` and `filled_from`.

    `filled_from` is `own` for an observed value, the `by` column name for the exact group median,
    or `overall` for the global median, which is used when the group has no observed values.
    Null keys form their own group. Group and global medians are computed in one pass over `df`.
    """
    observed_value = known_or_null(column(input_col), sentinel)
    stacked_df = df.select(
        stack(lit(2), lit(False), column(by), lit(True), lit(None)).alias(
            "is_overall", "key"
        ),
        observed_value.alias("value"),
    )
    medians_df = checkpoint(
        grouped_quantiles(stacked_df, "value", ["is_overall", "key"], {"median": 0.5})
    )
    overall_median = medians_df.filter("is_overall").select("median").scalar()

    group_median_col = unique_column_name("group_median", df.columns)
    group_medians_df = (
        medians_df.filter("NOT is_overall")
        .select("key", "median")
        .toDF(by, group_median_col)
    )
    fill_source = when(observed_value.isNotNull(), "own").when(
        col(group_median_col).isNotNull(), by
    )
    return (
        lookup_join(df, group_medians_df, [by], match_nulls=True)
        .withColumns(
            {
                f"filled_{input_col}": coalesce(
                    observed_value, group_median_col, overall_median
                ),
                "filled_from": fill_source.otherwise("overall"),
            }
        )
        .drop(group_median_col)
    )
