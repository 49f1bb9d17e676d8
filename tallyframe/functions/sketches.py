"""Mergeable sketches for approximate distinct counts and quantiles."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, kll_sketch_agg_double, when, xxhash64

# 2^14 registers: at most 16 KB per sketch and a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# At most about 400 KB per sketch. Exact up to this many values. Beyond that, the normalized rank
# error is below 0.02% with 99% confidence and practically never reaches 0.1%.
QUANTILE_SKETCH_SIZE = 16_384


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first, because the sketch supports only a few types and skips empty strings.
    """
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def quantile_sketch(value: Column) -> Column:
    """Aggregate the non-null doubles of a column into a KLL sketch."""
    return kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
