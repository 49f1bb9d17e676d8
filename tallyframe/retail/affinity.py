"""Market basket analysis of products frequently bought together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    posexplode,
    size,
    sort_array,
)

from tallyframe.operators.joins import lookup_join
from tallyframe.storage.scratch import checkpoint, materialize


def product_pairs(
    sales: DataFrame, min_support: float = 0.001, min_baskets: int = 2
) -> DataFrame:
    """Find product pairs that meet both the `min_baskets` count and the `min_support` fraction.

    A basket is the set of products on an invoice. Returns both stock codes in code point order,
    basket counts for the pair and each product, `support`, confidence in each direction and `lift`.

    A pair cannot be more frequent than either product, so infrequent products are pruned before
    pairing (Apriori). This leaves at most `1 / min_support` times the average number of products
    per basket. Pairs are aggregated map-side, so only their counts are shuffled.
    """
    items = materialize(
        sales.select("invoice", "stock_code").dropna().distinct(), "basket-items"
    )
    basket_count = items.agg(count_distinct("invoice")).first()[0]
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    frequent_items = checkpoint(
        items.groupBy("stock_code").count().filter(col("count") >= min_count)
    )

    baskets = (
        lookup_join(items, frequent_items.select("stock_code"), ["stock_code"], "inner")
        .groupBy("invoice")
        .agg(sort_array(collect_list("stock_code")).alias("codes"))
    )
    subsequent_codes = F.slice("codes", col("position") + 2, size("codes"))
    pairs = (
        baskets.select("codes", posexplode("codes").alias("position", "stock_code_a"))
        .select("stock_code_a", explode(subsequent_codes).alias("stock_code_b"))
        .groupBy("stock_code_a", "stock_code_b")
        .agg(count("*").alias("pair_count"))
        .filter(col("pair_count") >= min_count)
    )
    for side in "ab":
        join_key = f"stock_code_{side}"
        pairs = lookup_join(
            pairs, frequent_items.toDF(join_key, f"count_{side}"), [join_key], "inner"
        )
    pair_count = col("pair_count")
    return pairs.withColumns(
        {
            "support": pair_count / basket_count,
            "confidence_a_to_b": pair_count / col("count_a"),
            "confidence_b_to_a": pair_count / col("count_b"),
            "lift": pair_count / col("count_a") * basket_count / col("count_b"),
        }
    )
