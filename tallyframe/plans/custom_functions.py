"""Examples of user-defined Python functions applied to one column, multiple columns and batches."""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyframe.functions.columns import literal_array
from tallyframe.functions.numeric import KILOGRAMS_PER_POUND
from tallyframe.operators.custom import apply_function, map_batches
from tallyframe.plans.inputs import load_heroes, load_lines
from tallyframe.sources.tables import read_table

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICE_CUTS = (0.5, 1, 2.5, 5, 10)


def custom_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each hero's weight to kilograms using a scalar UDF."""
    weights_df = load_heroes(spark, data_dir).select("hero_id", "weight")
    return apply_function(
        weights_df, _to_kilograms, ["weight"], "weight_in_kg", "float"
    )


CUSTOM_SCALAR_FUNCTION_SQL = """
SELECT hero_id, weight, (if(isnan(weight), NULL, weight) * 0.4536::DOUBLE)::FLOAT AS weight_in_kg
FROM heroes
"""


def custom_multi_column_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's price bucket and score using two-column UDFs, one with an array input."""
    prices_df = load_lines(spark, data_dir).select("invoice", "stock_code", "price")
    cuts = literal_array(PRICE_CUTS)
    df = apply_function(prices_df, _count_cuts_below, ["price", cuts], "ranking", "int")
    return apply_function(
        df, _remainder, ["ranking", lit(len(PRICE_CUTS))], "score", "int"
    )


CUSTOM_MULTI_COLUMN_FUNCTION_SQL = """
SELECT
    invoice,
    stock_code,
    price,
    list_sum([(cut < if(isnan(price), NULL, price))::INT FOR cut IN [0.5, 1, 2.5, 5, 10]])::INT
        AS ranking,
    5 - ranking AS score
FROM invoice_lines
"""


def custom_batch_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the power flags in pandas batches, returning one row per true flag."""
    powers_df = read_table(spark, data_dir, "hero_powers")
    return map_batches(
        powers_df, _unpivot_powers, "hero_names string, power_name string"
    )


CUSTOM_BATCH_FUNCTION_SQL = """
SELECT hero_names, power_name
FROM (UNPIVOT hero_powers ON COLUMNS(* EXCLUDE hero_names) INTO NAME power_name VALUE is_held)
WHERE is_held
"""


def _to_kilograms(pounds: float) -> float:
    return pounds * KILOGRAMS_PER_POUND


def _count_cuts_below(number: float, cuts: list[float]) -> int:
    return len([cut for cut in cuts if cut < number])


def _remainder(part: int, whole: int) -> int:
    return whole - part


def _unpivot_powers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        flags = batch.set_index("hero_names")
        rows, cols = flags.eq(True).to_numpy().nonzero()
        yield pd.DataFrame(
            {"hero_names": flags.index[rows], "power_name": flags.columns[cols]}
        )
