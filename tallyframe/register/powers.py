"""Joins between heroes and powers on name. Both tables contain duplicate join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count, lit, posexplode
from pyspark.sql.types import BooleanType

from tallyframe.functions.columns import column, alias_columns
from tallyframe.functions.missing import known_or_null
from tallyframe.operators.joins import join_audit, skewed_join
from tallyframe.operators.literals import pad_positions
from tallyframe.operators.statistics import summary_aggregates


def rename_join_key(powers: DataFrame) -> DataFrame:
    """Rename the `hero_names` join key to `name` to match the hero register."""
    return powers.withColumnRenamed("hero_names", "name")


def join_powers(heroes: DataFrame, powers: DataFrame) -> DataFrame:
    """Left join heroes to all power records with the same name."""
    return skewed_join(heroes, rename_join_key(powers), "name")


def name_join_audit(heroes: DataFrame, powers: DataFrame) -> DataFrame:
    """Predict `join_powers` cardinality from key counts; see `operators.joins.join_audit`."""
    status_mapping = {
        "null_key": "null_name",
        "left_only": "no_powers",
        "right_only": "no_hero",
    }
    column_mapping = {
        "key_count": "name_count",
        "left_rows": "hero_rows",
        "right_rows": "power_rows",
    }
    audit = join_audit(heroes, rename_join_key(powers), "name")
    return audit.replace(status_mapping, subset="status").withColumnsRenamed(
        column_mapping
    )


def weight_stats_by_power(heroes: DataFrame, powers: DataFrame) -> DataFrame:
    """Compute the hero count and known-weight statistics for each boolean column of `powers`.

    A hero has a power if the flag is true in any record with that name. Records are aggregated by
    name before the join, so each hero counts once per power and the join cannot fan out.
    """
    power_cols = [
        field.name for field in powers.schema if isinstance(field.dataType, BooleanType)
    ]
    flags = array(*(bool_or(column(name)) for name in power_cols))
    flags_by_name = rename_join_key(powers).groupBy("name").agg(flags.alias("flags"))
    weights = heroes.select("name", known_or_null(col("weight")).alias("weight"))
    hero_powers = (
        skewed_join(weights, flags_by_name, "name", "inner", right_is_unique=True)
        .select("weight", posexplode("flags").alias("power", "is_held"))
        .filter("is_held")
    )
    statistics = (
        pad_positions(hero_powers, "power", len(power_cols))
        .groupBy("power")
        .agg(
            lit(power_cols)[col("power")].alias("power_name"),
            count("is_held").alias("hero_count"),
            count("weight").alias("weight_count"),
            *alias_columns(summary_aggregates(col("weight"), "weight")),
        )
    )
    return statistics.drop("power")
