"""Apply user-defined Python functions to rows and batches.

These are the only operators that send rows to Python workers. Data is transferred in Arrow
batches, and only for the required columns.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyframe.functions.columns import column

BatchFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def apply_function(
    df: DataFrame,
    function: Callable[..., Any],
    arguments: Sequence[str | Column],
    output_col: str,
    return_type: str | DataType,
    skip_missing: bool = True,
) -> DataFrame:
    """Add `output_col` by calling `function` on one or more columns as plain Python values.

    With `skip_missing`, rows with a null or NaN argument return null without calling the function,
    so it need not handle either. The check must run in Python because Spark evaluates a Python UDF
    for every row, even inside a `when`.
    """
    data_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(data_type)

    # Both functions are nested so that they are pickled by value and can run on workers where
    # this package is not installed.
    def to_python_list(array: pa.Array) -> list:
        """Like `to_pylist`, but several times faster for numbers and lists of numbers."""
        if array.null_count == 0 and pa.types.is_list(array.type):
            items = to_python_list(array.values)
            offsets = array.offsets.to_numpy().tolist()
            return [items[start:end] for start, end in zip(offsets, offsets[1:])]
        is_numeric = pa.types.is_floating(array.type) or pa.types.is_integer(array.type)
        if array.null_count == 0 and is_numeric:
            return array.to_numpy().tolist()
        return array.to_pylist()

    def call_per_row(*arrays: pa.Array) -> pa.Array:
        rows = zip(*map(to_python_list, arrays))
        if not skip_missing:
            return pa.array([function(*row) for row in rows], arrow_type)
        null_masks = [
            array.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
            for array in arrays
        ]
        null_counts = sum(null_masks).tolist()
        results = [
            None if null_count else function(*row)
            for null_count, row in zip(null_counts, rows)
        ]
        return pa.array(results, arrow_type)

    inputs = [
        column(argument) if isinstance(argument, str) else argument
        for argument in arguments
    ]
    return df.withColumn(output_col, arrow_udf(call_per_row, data_type)(*inputs))


def map_batches(
    df: DataFrame, function: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply a function that maps pandas batches to pandas batches with the given `schema`.

    The function may change the row count. It must process rows independently because batch
    boundaries are arbitrary.
    """
    return df.mapInPandas(function, schema)
