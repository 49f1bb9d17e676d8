"""Statistics, distributions, outliers and derived features for hero weights."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.models import StoredFences
from tallyframe.operators import bands, binning, outliers, scaling, statistics
from tallyframe.operators.cleaning import exclude_sentinel, normalize_missing
from tallyframe.operators.imputation import impute_group_median
from tallyframe.plans.inputs import (
    KNOWN_WEIGHTS_CTE,
    iqr_bounds_sql,
    outlier_report_sql,
    load_heroes,
    load_known_weights,
    quantile_rank_sql,
    quantile_sql,
    weight_statistics_sql,
)
from tallyframe.register import features
from tallyframe.sources.tables import read_table
from tallyframe.storage.scratch import create_scratch_folder


def weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows of weight statistics, one including the -99 sentinel and one excluding it.

    The difference shows the bias from treating the sentinel as a real weight.
    """
    return statistics.sentinel_summary(load_heroes(spark, data_dir), "weight")


WEIGHT_SUMMARY_SQL = "UNION ALL".join(f"""
    SELECT
        '{scope}' AS scope,
        count(*) AS weight_count,
        {weight_statistics_sql("weight")},
        {quantile_sql("weight", 1, 2)} AS median_weight
    FROM heroes
    WHERE NOT isnan(weight) AND {condition}
    """ for scope, condition in (("raw", "true"), ("valid", "weight <> -99")))


def weight_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight statistics by race and by gender, including -99 sentinel values."""
    return statistics.stats_by_dimension(
        load_heroes(spark, data_dir), ["race", "gender"], "weight"
    )


WEIGHT_STATS_BY_GROUP_SQL = "UNION ALL".join(f"""
    SELECT
        '{dimension}' AS grouped_by,
        {dimension} AS group_value,
        count(*) AS row_count,
        {weight_statistics_sql("number")}
    FROM (SELECT *, if(isnan(weight), NULL, weight) AS number FROM heroes)
    GROUP BY {dimension}
    """ for dimension in ("race", "gender"))


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of known weights with 11 equal-width bins."""
    return binning.histogram(load_known_weights(spark, data_dir), "weight", bins=11)


WEIGHT_HISTOGRAM_SQL = f"""
WITH {KNOWN_WEIGHTS_CTE},
extent AS (
    SELECT
        CASE
            WHEN min(weight) < max(weight) THEN 0
            WHEN min(weight) = 0 THEN 0.001::DOUBLE
            ELSE 0.001::DOUBLE * abs(min(weight))
        END AS margin,
        min(weight) - margin AS low,
        max(weight) + margin AS high
    FROM known
    HAVING count(*) > 0
),
bins AS (
    SELECT
        range::INT AS bin,
        low + bin * ((high - low) / 11) AS lower_edge,
        CASE WHEN bin = 10 THEN high ELSE low + (bin + 1) * ((high - low) / 11) END AS upper_edge
    FROM extent, range(11)
)
SELECT bins.*, count(weight) AS row_count
FROM bins
LEFT JOIN known ON (weight > lower_edge OR bin = 0) AND weight <= upper_edge
GROUP BY ALL
"""


def weight_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known weights, flagging those outside the IQR fences."""
    weights = load_known_weights(spark, data_dir)
    fences = StoredFences(spark, create_scratch_folder(spark, "weight-fences"))
    fences.fit(weights, ["weight"])
    return fences.apply(weights)


WEIGHT_OUTLIER_FLAGS_SQL = f"""
WITH {KNOWN_WEIGHTS_CTE},
fences AS (SELECT {iqr_bounds_sql("weight")} FROM known)
SELECT hero_id, weight, (weight NOT BETWEEN lower_fence AND upper_fence)::INT AS weight_out
FROM known, fences
"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts of known heights and weights."""
    measures = normalize_missing(
        load_heroes(spark, data_dir).select("height", "weight")
    )
    return outliers.iqr_fences(measures, measures.columns)


IQR_FENCES_SQL = "UNION ALL".join(
    outlier_report_sql(
        name,
        f"SELECT {name} AS value FROM heroes WHERE {name} <> -99 AND NOT isnan({name})",
    )
    for name in ("height", "weight")
)


def weight_outliers_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences and outlier counts per race, since typical weights vary by race."""
    known_weights = exclude_sentinel(load_heroes(spark, data_dir), "weight")
    return outliers.grouped_outlier_counts(known_weights, "weight", ["race"])


WEIGHT_OUTLIERS_BY_RACE_SQL = f"""
WITH {KNOWN_WEIGHTS_CTE},
fences AS (
    SELECT race, count(*) AS value_count, {iqr_bounds_sql("weight")} FROM known GROUP BY race
)
SELECT
    fences.*,
    count(*) FILTER (weight < lower_fence) AS below_count,
    count(*) FILTER (weight > upper_fence) AS above_count
FROM known
JOIN fences ON fences.race IS NOT DISTINCT FROM known.race
GROUP BY ALL
"""


def weight_percentile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known weight's zero-based percentile rank and inverted score (100 - rank)."""
    weights = load_known_weights(spark, data_dir)
    return binning.quantile_score(weights, "weight", 100, "percentile_weight")


WEIGHT_PERCENTILE_SCORE_SQL = f"""
WITH {KNOWN_WEIGHTS_CTE}
SELECT
    hero_id,
    weight,
    {quantile_rank_sql("weight", 100)} AS ranking,
    100 - ranking AS percentile_weight
FROM known
"""


def weight_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero with the bounds and label of their weight band."""
    weights = load_heroes(spark, data_dir).select("hero_id", "weight")
    return bands.label_bands(weights, "weight", features.WEIGHT_BANDS, "weight_grp")


WEIGHT_BANDS_CTE = f"""
bands AS (
    SELECT b::DOUBLE AS b, t::DOUBLE AS t, weight_grp
    FROM (VALUES {", ".join(map(repr, features.WEIGHT_BANDS))}) AS listed (b, t, weight_grp)
)"""

WEIGHT_BAND_LABELS_SQL = f"""
WITH {WEIGHT_BANDS_CTE}
SELECT hero_id, weight, bands.* FROM heroes LEFT JOIN bands ON b <= weight AND weight < t
"""


def weight_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heroes per weight band, with null weights left unlabeled and again labeled `NA`."""
    heroes = load_heroes(spark, data_dir)
    return bands.band_counts(heroes, "weight", features.WEIGHT_BANDS, "weight_grp")


WEIGHT_BAND_COUNTS_SQL = f"""
WITH {WEIGHT_BANDS_CTE},
variants AS (
    SELECT 'raw' AS variant, weight FROM heroes
    UNION ALL
    SELECT 'filled', coalesce(weight, -99) FROM heroes
)
SELECT variant, weight_grp, count(*) AS row_count
FROM variants
LEFT JOIN bands ON b <= weight AND weight < t
GROUP BY variant, weight_grp
ORDER BY variant, weight_grp NULLS FIRST
"""


def weight_buckets_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize each hero's weight using per-race cut points parsed from a list string."""
    weights = load_heroes(spark, data_dir).select("hero_id", "race", "weight")
    cuts_by_race = read_table(spark, data_dir, "weight_cuts")
    return bands.bucketize_by_key(weights, "weight", cuts_by_race, key="race")


WEIGHT_BUCKETS_FROM_TEXT_SQL = r"""
WITH lists AS (
    SELECT race, TRY_CAST(regexp_replace(cuts, '\s', '', 'g') AS DOUBLE[]) AS cuts
    FROM weight_cuts
    WHERE regexp_full_match(
        regexp_replace(cuts, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?', '0', 'g'),
        '\s*\[\s*(0\s*(,\s*0\s*)*)?\]\s*'
    )
)
SELECT
    hero_id,
    race,
    weight,
    if(NOT isnan(weight), len([cut FOR cut IN cuts IF cut < weight]), NULL)::INT AS bucket_no
FROM heroes
LEFT JOIN lists USING (race)
"""


def impute_weight_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights with the exact median for the hero's race."""
    imputed = impute_group_median(load_heroes(spark, data_dir), "weight", by="race")
    return imputed.select("hero_id", "race", "filled_weight", "filled_from")


IMPUTE_WEIGHT_BY_RACE_SQL = f"""
WITH {KNOWN_WEIGHTS_CTE},
races AS (SELECT race, {quantile_sql("weight", 1, 2)} AS median FROM known GROUP BY race)
SELECT
    hero_id,
    heroes.race,
    coalesce(known.weight, median, (SELECT {quantile_sql("weight", 1, 2)} FROM known))
        AS filled_weight,
    CASE
        WHEN known.weight IS NOT NULL THEN 'own'
        WHEN median IS NOT NULL THEN 'race'
        ELSE 'overall'
    END AS filled_from
FROM heroes
LEFT JOIN known USING (hero_id)
LEFT JOIN races ON races.race IS NOT DISTINCT FROM heroes.race
"""


def standardized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each known weight, excluding the -99 sentinel to avoid bias."""
    weights = load_known_weights(spark, data_dir)
    return scaling.standard_scale(weights, "weight", "z_weight", with_mean=True)


STANDARDIZED_WEIGHTS_SQL = f"""
WITH {KNOWN_WEIGHTS_CTE}
SELECT
    hero_id,
    weight,
    coalesce((weight - avg(weight) OVER ()) / nullif(stddev_samp(weight) OVER (), 0), 0) AS z_weight
FROM known
"""


def hero_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cleaned race and imputed, kilogram, binarized and scaled weights to the register."""
    return features.add_features(load_heroes(spark, data_dir))


HERO_FEATURE_RUN_SQL = """
WITH numbers AS (SELECT *, if(isnan(weight), NULL, weight) AS number FROM heroes)
SELECT
    * EXCLUDE (number),
    CASE WHEN race = '-' THEN 'null' ELSE race END AS clean_race,
    coalesce(weight, -99) AS clean_weight,
    (number * 0.4536::DOUBLE)::FLOAT AS weight_in_kg,
    coalesce(number > 112.25, false)::DOUBLE AS binarized_weight,
    coalesce(number / nullif(stddev_samp(number) OVER (), 0), 0 * number) AS scaled_weight
FROM numbers
"""
