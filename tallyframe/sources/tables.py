"""Schemas and batch and streaming readers for the Parquet tables in a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyframe.functions.columns import to_ddl
from tallyframe.storage.folders import Folder

INVOICE_LINE_COLUMNS = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
    "loaded_on": "date",
}
HERO_COLUMNS = {
    "hero_id": "bigint",
    "name": "string",
    "gender": "string",
    "eye_color": "string",
    "race": "string",
    "height": "double",
    "publisher": "string",
    "alignment": "string",
    "weight": "double",
}
POWERS = (
    "gliding",
    "night_sight",
    "stone_skin",
    "mind_speech",
    "quick_mending",
    "fire_shaping",
    "frost_touch",
    "shadow_step",
    "giant_strength",
    "water_lungs",
    "storm_call",
    "time_skip",
)
POWER_COLUMNS = {"hero_names": "string", **dict.fromkeys(POWERS, "boolean")}
ARCHIVE_COLUMNS = {"file_id": "bigint", "line_no": "int", "raw_line": "string"}

TABLES = {
    "invoice_lines": INVOICE_LINE_COLUMNS,
    "heroes": HERO_COLUMNS,
    "hero_powers": POWER_COLUMNS,
    "invoice_csv": ARCHIVE_COLUMNS,
    "hero_csv": ARCHIVE_COLUMNS,
    "power_csv": ARCHIVE_COLUMNS,
    "value_bands": {"scheme": "string", "b": "double", "t": "double", "band": "string"},
    "weight_cuts": {"race": "string", "cuts": "string"},
    "report_periods": {
        "period_name": "string",
        "start_date": "date",
        "end_date": "date",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a folder) with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def file_stream(spark: SparkSession, options: Mapping[str, str]) -> DataStreamReader:
    """Return a file stream reader with safe defaults, overridden by `options`."""
    # By default, Spark silently skips newly copied files whose timestamps are over a week old.
    defaults = {"maxFileAge": "36500d"}
    # Split a backlog into micro-batches so that a failure does not lose all progress.
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(2**40)
    return spark.readStream.options(**{**defaults, **options})


def stream_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str], **options: str
) -> DataFrame:
    """Stream existing and new Parquet files from a folder.

    `options`, such as `maxFilesPerTrigger`, are passed to Spark's file source.
    """
    return file_stream(spark, options).schema(to_ddl(columns)).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream one table from a data folder."""
    folder = Folder(spark, data_dir)
    entry = f"{name}.parquet"
    if folder.holds_file(entry):
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        entry = f"{{{entry}}}"
    return stream_parquet(spark, folder.child(entry), TABLES[name], **options)
