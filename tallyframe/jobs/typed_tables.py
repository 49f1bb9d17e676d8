"""Convert a CSV export with an unknown schema into a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from tallyframe.functions.columns import column
from tallyframe.operators.literals import inline_table, pad_positions
from tallyframe.sources.csv_files import (
    make_unique_field_names,
    read_fields,
    read_header,
    with_inferred_types,
)
from tallyframe.storage.scratch import materialize
from tallyframe.storage.versioned import VersionedTable

_PROFILE_SCHEMA = (
    "field_no int, column_name string, stored_type string, value_count bigint, null_count bigint, "
    "distinct_count bigint, min_value double, max_value double"
)


def convert_export(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Write the export as a new table version at `output_path` and return its column profile.

    Column names come from the header, and each column gets the narrowest type that fits all of its
    values, so no record or value is lost. Nothing is written if the export has no lines at all.
    See `profile_table` for the contents of the profile.
    """
    headers = read_header(spark, input_dir)
    if not headers:
        return inline_table(spark, [], _PROFILE_SCHEMA)
    names = make_unique_field_names(headers)
    typed_df = with_inferred_types(
        materialize(read_fields(spark, input_dir, names), "fields")
    )
    # Keep the original headers as metadata: unlike column names, they can be empty or duplicated.
    columns = [
        column(n).alias(n, metadata={"heading": text})
        for n, text in zip(names, headers)
    ]
    table = VersionedTable(spark, output_path)
    table.write(typed_df.select(*columns))
    return profile_table(table.read())


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, header, type, exact counts and numeric min and max.

    Values are pre-aggregated in a single pass, so a very frequent value does not cause skew.
    """

    def to_value_struct(field: StructField) -> Column:
        value = column(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        # Adding zero normalizes -0.0 to 0.0.
        text = (value + 0 if is_numeric else value).cast("string")
        number = (value if is_numeric else lit(None)).cast("double")
        return struct(text.alias("text"), number.alias("number"))

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    fields, position = df.schema.fields, col("pos")
    headers = [field.metadata.get("heading", field.name) for field in fields]
    types = [field.dataType.simpleString().removesuffix("_ntz") for field in fields]
    values = df.select(posexplode(array(*map(to_value_struct, fields)))).select(
        position, "col.*"
    )
    return (
        pad_positions(values.groupBy(*values.columns).count(), "pos", len(fields))
        .groupBy(position)
        .agg(
            (position + 1).alias("field_no"),
            lit(headers)[position].alias("column_name"),
            lit(types)[position].alias("stored_type"),
            count_rows_where(col("text").isNotNull()).alias("value_count"),
            count_rows_where(col("text").isNull()).alias("null_count"),
            count("text").alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .drop("pos")
    )
