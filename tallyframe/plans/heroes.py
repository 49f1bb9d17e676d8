"""Queries that filter, profile and clean the heroes table and join it to its lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.operators import cleaning, profiling
from tallyframe.operators.joins import range_join
from tallyframe.plans.inputs import load_heroes, weight_statistics_sql
from tallyframe.register import powers
from tallyframe.sources.tables import HERO_COLUMNS, POWERS, read_table


def heroes_of_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heroes whose race is exactly `Cyborg`."""
    return load_heroes(spark, data_dir).filter(col("race") == "Cyborg")


HEROES_OF_RACE_SQL = "SELECT * FROM heroes WHERE race = 'Cyborg'"


def missing_weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null weight; the -99 sentinel is not treated as null."""
    return load_heroes(spark, data_dir).filter(col("weight").isNull())


MISSING_WEIGHT_ROWS_SQL = "SELECT * FROM heroes WHERE weight IS NULL"


def race_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heroes by race."""
    return profiling.value_counts(load_heroes(spark, data_dir), "race")


RACE_COUNTS_SQL = "SELECT race, count(*) AS row_count FROM heroes GROUP BY race"


def hero_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each column of the heroes table."""
    return profiling.cardinality_profile(load_heroes(spark, data_dir))


HERO_CARDINALITY_PROFILE_SQL = "SELECT count(DISTINCT COLUMNS(*)) FROM heroes"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and each sentinel per column, since most missing values are not null."""
    return profiling.missing_value_profile(load_heroes(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT
        '{name}' AS column_name,
        count(*) FILTER ({name} IS NULL) AS null_count,
        count(*) FILTER (isnan(number)) AS nan_count,
        count(*) FILTER (number = -99) AS sentinel_count,
        count(*) FILTER ({name}::VARCHAR = '-') AS dash_count,
        count(*) FILTER ({name}::VARCHAR = 'null') AS null_text_count,
        (null_count + nan_count + sentinel_count + dash_count + null_text_count)
            / nullif(count(*), 0) AS missing_share
    FROM (SELECT *, {"NULL" if type_name == "string" else name}::DOUBLE AS number FROM heroes)
    """ for name, type_name in HERO_COLUMNS.items())


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop heroes with a null or NaN in race, height or weight."""
    return cleaning.drop_missing(
        load_heroes(spark, data_dir), ["race", "height", "weight"]
    )


DROP_MISSING_ROWS_SQL = """
SELECT * FROM heroes WHERE race IS NOT NULL AND NOT isnan(height) AND NOT isnan(weight)
"""


def fill_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls and NaNs with zero in all numeric columns of the heroes table."""
    return cleaning.fill_missing(load_heroes(spark, data_dir))


FILL_MISSING_NUMBERS_SQL = """
SELECT * REPLACE (
    CASE WHEN NOT isnan(height) THEN height ELSE 0 END AS height,
    CASE WHEN NOT isnan(weight) THEN weight ELSE 0 END AS weight
)
FROM heroes
"""


def normalize_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaNs and missing-value sentinels in the heroes table with null."""
    return cleaning.normalize_missing(load_heroes(spark, data_dir), keep=["hero_id"])


NORMALIZE_MISSING_VALUES_SQL = """
SELECT
    hero_id,
    nullif(nullif(COLUMNS(['name', 'gender', 'eye_color', 'race']), '-'), 'null'),
    if(isnan(height), NULL, nullif(height, -99)) AS height,
    nullif(nullif(COLUMNS(['publisher', 'alignment']), '-'), 'null'),
    if(isnan(weight), NULL, nullif(weight, -99)) AS weight
FROM heroes
"""


def heroes_with_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join heroes to their power flags on name."""
    powers_df = read_table(spark, data_dir, "hero_powers")
    return powers.join_powers(load_heroes(spark, data_dir), powers_df)


HEROES_WITH_POWERS_SQL = """
SELECT name, * EXCLUDE (name, hero_names) FROM heroes LEFT JOIN hero_powers ON name = hero_names
"""


def name_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the hero-to-power join on name, grouping join keys by match status.

    Both sides have duplicate keys, so run this to find the join's output row count in advance.
    """
    powers_df = read_table(spark, data_dir, "hero_powers")
    return powers.name_join_audit(load_heroes(spark, data_dir), powers_df)


NAME_JOIN_AUDIT_SQL = """
WITH names AS (
    SELECT coalesce(name, hero_names) AS name, coalesce(h, 0) AS h, coalesce(p, 0) AS p
    FROM (SELECT name, count(*) AS h FROM heroes GROUP BY name)
    FULL JOIN (SELECT hero_names, count(*) AS p FROM hero_powers GROUP BY hero_names)
        ON name IS NOT DISTINCT FROM hero_names
)
SELECT
    CASE
        WHEN name IS NULL THEN 'null_name'
        WHEN p = 0 THEN 'no_powers'
        WHEN h = 0 THEN 'no_hero'
        WHEN h * p = 1 THEN 'one_to_one'
        ELSE 'repeated'
    END AS status,
    count(*) AS name_count,
    sum(h)::BIGINT AS hero_rows,
    sum(p)::BIGINT AS power_rows,
    sum(CASE WHEN name IS NOT NULL AND p > 0 THEN h * p ELSE h END)::BIGINT AS joined_rows
FROM names
GROUP BY status
"""


def weight_stats_by_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hero count and statistics of non-missing weights for each power."""
    powers_df = read_table(spark, data_dir, "hero_powers")
    return powers.weight_stats_by_power(load_heroes(spark, data_dir), powers_df)


WEIGHT_STATS_BY_POWER_SQL = "UNION ALL".join(f"""
    SELECT
        '{power}' AS power_name,
        count(*) AS hero_count,
        count(known) AS weight_count,
        {weight_statistics_sql("known")}
    FROM (SELECT name, if(isnan(weight), NULL, nullif(weight, -99)) AS known FROM heroes)
    WHERE name IN (SELECT hero_names FROM hero_powers WHERE {power})
    """ for power in POWERS)


def height_band_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range join each hero to the bounds and label of every matching height band."""
    bands_df = read_table(spark, data_dir, "value_bands").filter(
        col("scheme") == "height"
    )
    heights_df = load_heroes(spark, data_dir).select("hero_id", "height")
    return range_join(heights_df, "height", bands_df.drop("scheme"), "b", "t")


HEIGHT_BAND_LOOKUP_SQL = """
WITH bands AS (SELECT * FROM value_bands WHERE scheme = 'height' AND NOT isnan(t))
SELECT hero_id, height, b, t, band FROM heroes LEFT JOIN bands ON b <= height AND height < t
"""
