"""Jobs for the CSV exports of the hero dataset, with column types inferred from the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from tallyframe.functions.columns import alias_columns, snake_case
from tallyframe.functions.missing import SENTINEL, known_or_null
from tallyframe.jobs.delivery import write_reports
from tallyframe.operators.binning import histogram
from tallyframe.operators.cleaning import exclude_sentinel
from tallyframe.operators.profiling import cardinality_profile, value_counts
from tallyframe.operators.quantiles import Distribution
from tallyframe.operators.statistics import (
    stats_by_dimension,
    summary_aggregates,
    summary_stats,
)
from tallyframe.register.powers import join_powers
from tallyframe.sources.csv_files import Layout, read_export

# Columns required for profiling. An export may contain additional columns.
_PROFILED_COLUMNS = {"gender": "string", "race": "string", "weight": "double"}


def run_hero_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    race: str = "Cyborg",
    layout: Layout | None = None,
) -> dict[str, DataFrame]:
    """Profile the hero export and write these reports under `output_dir`:

    - `overview`, one row with record counts and the main weight statistics;
    - `race_counts`, `heroes_of_race` for the given race, and `missing_weights`;
    - `cardinality`, the distinct count of every column;
    - `weight_by_group`, per race and per gender;
    - `known_weight_stats` and `known_weight_histogram`, both excluding the sentinel.

    See `sources.csv_files.read_export` for `layout`.
    """
    heroes = read_export(spark, input_dir, _PROFILED_COLUMNS, layout)
    weight_distribution = Distribution.of_columns(heroes, ["weight"])
    (median,) = weight_distribution.quantile_lists([0.5]).get("weight", [None])
    valid_counts = exclude_sentinel(weight_distribution.counts, "value")
    return write_reports(
        {
            "overview": _build_overview(heroes, race, median),
            "race_counts": value_counts(heroes, "race"),
            "heroes_of_race": heroes.filter(col("race") == race),
            "missing_weights": heroes.filter(col("weight").isNull()),
            "cardinality": cardinality_profile(heroes),
            "weight_by_group": stats_by_dimension(heroes, ["race", "gender"], "weight"),
            "known_weight_stats": summary_stats(heroes, "weight", exclude=SENTINEL),
            "known_weight_histogram": histogram(
                valid_counts, "value", occurrences="occurrences"
            ),
        },
        output_dir,
    )


def run_hero_power_join(
    spark: SparkSession,
    hero_dir: str,
    power_dir: str,
    hero_layout: Layout | None = None,
    power_layout: Layout | None = None,
) -> DataFrame:
    """Left-join the hero export to the power export by name, inferring both schemas."""
    heroes = read_export(spark, hero_dir, {"name": "string"}, hero_layout)
    powers = read_export(spark, power_dir, {"hero_names": "string"}, power_layout)
    return join_powers(heroes, powers)


def _build_overview(heroes: DataFrame, race: str, median: float | None) -> DataFrame:
    weight = col("weight")
    return heroes.agg(
        count("*").alias("row_count"),
        count_distinct("race").alias("distinct_races"),
        count_if(col("race") == race).alias(f"{snake_case(race)}_count"),
        count_if(weight.isNull()).alias("null_weights"),
        *alias_columns(summary_aggregates(weight, "weight")),
        lit(median).cast("double").alias("median_weight"),
        count(known_or_null(weight)).alias("valid_count"),
        avg(known_or_null(weight)).alias("valid_mean_weight"),
    )
