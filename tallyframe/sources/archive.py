"""CSV exports archived as a table of numbered lines: `file_id`, `line_no` and `raw_line`.

Line 1 of each file is its header. This format preserves the raw text and position of every line,
so validation can report exactly where an error occurs.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    when,
    xxhash64,
)

from tallyframe.functions.parsing import matches_pattern
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.literals import inline_table
from tallyframe.sources.csv_files import (
    BLANK_PATTERN,
    split_fields,
    split_header,
    strip_carriage_return,
)
from tallyframe.sources.inference import infer_types
from tallyframe.storage.scratch import materialize

HEADER_LINE_NO = 1
LINES_PER_PART = 250_000

# Matches a quoted field with doubled inner quotes, or an unquoted field with no quotes or commas.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def filter_records(lines: DataFrame) -> DataFrame:
    """Filter out headers and blank lines."""
    return lines.filter(is_record())


def is_record() -> Column:
    """Check whether an archived line is a data record rather than a header or blank line."""
    return (col("line_no") != HEADER_LINE_NO) & ~matches_pattern(
        col("raw_line"), BLANK_PATTERN
    )


def get_header_line(lines: DataFrame) -> str | None:
    """Return the header line of the export's first file, or None if there is no header."""
    header_row = (
        lines.filter(col("line_no") == HEADER_LINE_NO).orderBy("file_id").first()
    )
    return header_row.raw_line if header_row else None


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line consists of exactly `count` correctly quoted fields."""
    return matches_pattern(
        line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}"
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the export's schema, taking column names from the header and types from all records.

    Returns the same columns as `inference.infer_types`, with no rows if the export has no header.
    """
    headers = split_header(get_header_line(lines) or "")
    if not headers:
        schema = (
            "field_no int, column_name string, inferred_type string, value_count bigint"
        )
        return inline_table(lines.sparkSession, [], schema)
    names = [f"field_{position}" for position in range(len(headers))]
    parsed = filter_records(lines).select(
        split_fields(col("raw_line"), names).alias("record")
    )
    return infer_types(parsed.select("record.*"), headers)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as an archive, with an extra `source_file` column.

    Large files are read in parallel blocks. Each task numbers its own lines, and the numbers are
    then offset by the line counts of the file's preceding blocks, which avoids sorting the lines.
    """
    raw_lines = spark.read.option("recursiveFileLookup", "true").text(
        path, lineSep="\n"
    )
    indexed_lines = materialize(
        raw_lines.select(
            strip_carriage_return(col("value")).alias("raw_line"),
            col("_metadata.file_path").alias("source_file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
        ),
        "numbered-lines",
    )
    running_count = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("block")
    )
    block_offsets = (
        indexed_lines.groupBy("source_file", "block")
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .select(
            "source_file",
            "block",
            (running_count - col("last_position")).alias("shift"),
        )
    )
    return lookup_join(indexed_lines, block_offsets, ["source_file", "block"]).select(
        xxhash64("source_file").alias("file_id"),
        expr("int(position + shift)").alias("line_no"),
        "raw_line",
        "source_file",
    )


def restore_files(
    lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write an archive back to CSV files under `<path>/file_id=<n>/part=<m>/...`.

    Large files are split into parts, each starting with the export's header, so no task has to
    write more than `lines_per_part` lines of one file. `path` must not already exist. Lines end in
    CRLF to preserve any trailing carriage return in the record itself.
    """
    # Readers skip the first non-blank line as the header, so a part must never start with a record.
    header = get_header_line(lines) or ""
    if re.fullmatch(BLANK_PATTERN, header):
        header = "untitled"
    line_no = col("line_no")
    is_first = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy(line_no)) == 1
    )
    record = when(line_no != HEADER_LINE_NO, col("raw_line"))
    text = concat_ws("\r\n", when(is_first, header), record)
    record_index = greatest(line_no - (HEADER_LINE_NO + 1), lit(0))
    (
        lines.withColumn("part", floor(record_index / lines_per_part))
        .withColumn("text", text)
        .sortWithinPartitions("file_id", "part", line_no)
        .select("file_id", "part", "text")
        .write.partitionBy("file_id", "part")
        .text(path, lineSep="\r\n")
    )


def restored_file_id(path: Column) -> Column:
    """Extract the `file_id` from a restored file's path, or null for any other path."""
    return regexp_extract(path, r".*/file_id=(-?\d+)/", 1).try_cast("bigint")
