"""Build DataFrame rows from literals instead of reading them from storage."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Passing the rows through Arrow embeds them in the query plan, so Spark knows their exact size
    and needs no Python worker to read them.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def pad_positions(df: DataFrame, position_col: str, count: int) -> DataFrame:
    """Append an otherwise null row for each integer `position_col` value from 0 to `count - 1`.

    Grouping by that column then returns a row for every position, without a join to fill gaps.
    """
    positions_df = (
        df.sparkSession.range(count, numPartitions=1)
        .selectExpr("int(id)")
        .toDF(position_col)
    )
    return df.unionByName(positions_df, allowMissingColumns=True)
