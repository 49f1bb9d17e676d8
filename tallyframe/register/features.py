"""Feature engineering and weight band definitions for the hero register."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.functions.missing import NULL_TEXT, impute_constant, replace_placeholder
from tallyframe.functions.numeric import binarize, pounds_to_kilograms
from tallyframe.operators.scaling import standard_scale

# The weight above which a hero is flagged as heavy.
HEAVY_THRESHOLD_POUNDS = 112.25

# Weight bands in pounds: lower bound (inclusive), upper bound (exclusive) and label.
# The first band captures the missing-weight sentinel.
WEIGHT_BANDS = (
    (-100.0, 0.0, "NA"),
    (0.001, 50.0, "0-50 Lbs"),
    (50.0, 100.0, "51-100 Lbs"),
    (100.0, 200.0, "101-200 Lbs"),
    (200.0, 300.0, "201-300 Lbs"),
    (300.0, 400.0, "301-400 Lbs"),
    (400.0, 500.0, "401-500 Lbs"),
    (500.0, 600.0, "501-600 Lbs"),
    (600.0, 1000.0, "600+ Lbs"),
)


def add_features(
    heroes: DataFrame,
    heavy_threshold: float = HEAVY_THRESHOLD_POUNDS,
    unknown_race: str | None = NULL_TEXT,
) -> DataFrame:
    """Add `clean_race`, `clean_weight`, `weight_in_kg`, `binarized_weight` and `scaled_weight`.

    `unknown_race` replaces the `-` placeholder; pass None for SQL NULL. The last three columns use
    the raw weight, so the sentinel is treated as a real value unless it is removed beforehand.
    """
    weight = col("weight")
    features = heroes.withColumns(
        {
            "clean_race": replace_placeholder(col("race"), replacement=unknown_race),
            "clean_weight": impute_constant(weight),
            "weight_in_kg": pounds_to_kilograms(weight),
            "binarized_weight": binarize(weight, heavy_threshold),
        }
    )
    return standard_scale(features, "weight", "scaled_weight")
