"""Read the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

# Additional columns are allowed and are preserved on read.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "source"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) and check for required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column_name
        for column_name in REQUIRED_COLUMNS[name]
        if column_name not in df.columns
    ]:
        raise ValueError(f"{name} in {data_dir} lacks the columns {missing}")
    return df
