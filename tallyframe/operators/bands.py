"""Classify numeric values using manually maintained ranges and cut points."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, inline_outer, lit

from tallyframe.functions.columns import column, quoted, unique_column_name
from tallyframe.functions.missing import SENTINEL, impute_constant
from tallyframe.functions.numeric import threshold_index
from tallyframe.functions.parsing import parse_number_list
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.profiling import value_counts

# (inclusive lower bound, exclusive upper bound, label)
Band = tuple[float, float, str]

_CELLS_SCHEMA = "array<array<struct<b double, t double, label string>>>"


def label_bands(
    df: DataFrame, input_col: str, bands: Sequence[Band], output_col: str = "band"
) -> DataFrame:
    """Add the bounds (`b`, `t`) and label (`output_col`) of each band containing the value.

    Emits one row per matching band, or one row with nulls if none match. The bands are inlined
    into a single expression; use `joins.range_join` for a large table of bands.
    """
    valid_bands = [band for band in bands if None not in band[:2] and band[0] < band[1]]
    bounds = sorted({float(bound) for band in valid_bands for bound in band[:2]})
    # All values between two adjacent bounds match the same bands.
    bands_by_bin = [
        [
            {"b": low, "t": high, "label": label}
            for low, high, label in valid_bands
            if low < end <= high
        ]
        for end in bounds
    ]
    band_lookup = from_json(lit(json.dumps(bands_by_bin)), _CELLS_SCHEMA)
    when_clauses = [
        f"WHEN {quoted(input_col)} < double('{end!r}') THEN {i}"
        for i, end in enumerate(bounds)
    ]
    bin_index = expr(
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "int(NULL)"
    )
    return df.select(
        "*", inline_outer(band_lookup[bin_index]).alias("b", "t", output_col)
    )


def band_counts(
    df: DataFrame,
    input_col: str,
    bands: Sequence[Band],
    output_col: str = "band",
    fill: float = SENTINEL,
) -> DataFrame:
    """Compute `row_count` per band label and `variant` in a single scan.

    The `raw` variant uses the original values; `filled` first replaces nulls with `fill`.
    Rows that match no band are counted under a null label.
    """
    value = column(input_col)
    variants = [value.alias("raw"), impute_constant(value, fill).alias("filled")]
    labelled_df = label_bands(
        df.unpivot([], variants, "variant", "value"), "value", bands, output_col
    )
    return value_counts(labelled_df, "variant", output_col).orderBy(
        "variant", quoted(output_col)
    )


def bucketize_by_key(
    df: DataFrame,
    input_col: str,
    cuts_df: DataFrame,
    key: str,
    output_col: str = "bucket_no",
) -> DataFrame:
    """Add a bucket index: the number of cut points for the row's key strictly below the value.

    `cuts_df` has one row per key, with `cuts` as a JSON string that is parsed once per key before
    the join. The bucket is null if the value is missing or the key has no valid cut list.
    """
    cuts_col = unique_column_name("cuts", df.columns)
    parsed_df = cuts_df.select(
        quoted(key), parse_number_list(col("cuts")).alias(cuts_col)
    )
    bucket = threshold_index(column(input_col), col(cuts_col))
    return (
        lookup_join(df, parsed_df, [key]).withColumn(output_col, bucket).drop(cuts_col)
    )
