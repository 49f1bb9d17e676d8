"""Read directories of CSV files, each with a header line.

Lines are parsed into string fields, which are then cast individually, so an unparseable field
becomes null without affecting the rest of its record. Blank lines are skipped, missing and empty
fields are null, and any number of extra fields is ignored. Lines end in LF or CRLF; a carriage
return anywhere else is treated as data.
"""

import csv
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    octet_length,
    regexp_extract,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyframe.functions.columns import column, to_ddl, snake_case
from tallyframe.functions.parsing import parse_as, spark_type
from tallyframe.sources.inference import infer_column_types, can_widen
from tallyframe.sources.tables import file_stream
from tallyframe.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Maps column names to the type names accepted by `parsing.parse_as`.
Layout = Mapping[str, str]

# Comma-delimited and double-quoted, with inner quotes doubled. Backslashes and spaces are literal.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
}
# Spark's CSV reader skips lines that contain only spaces and control characters.
BLANK_PATTERN = r"[\x00-\x20]*+"

_FILE_OPTIONS = {"header": "true", "recursiveFileLookup": "true"}
# A delimiter and quote that cannot occur within a line make the CSV reader return whole lines.
# Unlike the text reader, it still recognizes each file's header.
_WHOLE_LINE_OPTIONS = {"sep": "\n\n", "quote": "\n", "escape": "\n", "lineSep": "\n"}
# Reader options that do not affect how a line is split into fields.
_SOURCE_OPTIONS = {
    *_FILE_OPTIONS,
    *("encoding", "pathGlobFilter", "modifiedAfter", "modifiedBefore"),
    *("maxFilesPerTrigger", "maxBytesPerTrigger", "maxFileAge", "latestFirst"),
}


def read_fields(
    spark: SparkSession, path: str, names: Sequence[str] | None = None, **options: str
) -> DataFrame:
    """Read CSV files with every column as a string.

    Column names come from the header, or by position from `names`. `options` are passed to Spark's
    CSV reader. Any dialect option other than `sep` falls back to that reader's own parsing, which
    fails on lines with more than `maxColumns` fields.
    """
    names = names or make_unique_field_names(read_header(spark, path, **options))
    if not names:
        return spark.range(0).select()
    return _fields(spark.read, path, names, options)


def stream_fields(
    spark: SparkSession, path: str, names: Sequence[str], **options: str
) -> DataFrame:
    """Stream existing and new CSV files from a directory, parsed as in `read_fields`."""
    return _fields(file_stream(spark, options), path, names, options)


def read_header(spark: SparkSession, path: str, **options: str) -> list[str]:
    """Return the raw header fields of one of the files, or an empty list if there are no lines."""
    source_opts = {
        key: options[key] for key in options if key in {*_SOURCE_OPTIONS, "lineSep"}
    }
    reader = spark.read.options(
        **{**_FILE_OPTIONS, **_WHOLE_LINE_OPTIONS, **source_opts, "header": "false"}
    )
    first_row = (
        reader.csv(path, schema="line string")
        .select(strip_carriage_return(col("line")))
        .first()
    )
    dialect = {**CSV_DIALECT, **options}
    return split_header(
        first_row[0] if first_row else "", dialect["sep"], dialect["quote"]
    )


def split_header(header: str, sep: str = ",", quote: str = '"') -> list[str]:
    """Split a header line into its fields."""
    # Mask carriage returns, which Python's CSV reader would treat as line terminators.
    fields = next(
        csv.reader([header.replace("\r", "\ud800")], delimiter=sep, quotechar=quote)
    )
    return [field.replace("\ud800", "\r") for field in fields]


def make_unique_field_names(headers: Sequence[str]) -> list[str]:
    """Return unique column names, disambiguating empty or duplicate headers by position."""
    names, seen = [], set()
    for position, header in enumerate(headers):
        name = header or f"_c{position}"
        while name.lower() in seen:
            name = f"{name}_{position}"
        names.append(name)
        seen.add(name.lower())
    return names


def split_fields(line: Column, names: Sequence[str], sep: str = ",") -> Column:
    """Parse the first `len(names)` fields of a line into a struct of strings.

    Long lines are first truncated after the last required field, since Spark's parser fails on
    lines with thousands of fields.
    """
    delimiter = rf"\x{{{ord(sep):x}}}"
    field = rf'(?:"(?:[^"]++|"")*+"?)?+[^{delimiter}]*+'
    truncated = regexp_extract(
        line, rf"\A{field}(?:{delimiter}{field}){{0,{len(names) - 1}}}+", 0
    )
    max_columns = len(names) + 1000
    bounded_line = when(octet_length(line) < max_columns, line).otherwise(truncated)
    options = {**CSV_DIALECT, "sep": sep, "maxColumns": str(max_columns)}
    return from_csv(bounded_line, text_schema(names), options)


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF-terminated text on LF."""
    # Slice bytes to avoid the cost of counting characters.
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def read_csv(
    spark: SparkSession, path: str, schema: Layout | None = None, **options: str
) -> DataFrame:
    """Read CSV files into a typed DataFrame.

    `schema` lists the columns in field order. If omitted, names come from the header and types are
    inferred in an extra pass over all of the data.
    """
    if schema is None:
        return with_inferred_types(read_fields(spark, path, **options))
    df = read_fields(spark, path, list(schema), **options)
    return df.withColumns(
        {name: parse_as(column(name), schema[name]) for name in schema}
    )


def read_export(
    spark: SparkSession,
    path: str,
    required_types: Layout | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Read CSV files, converting header names to snake case and inferring types from the data.

    `required_types` lists the columns that must have a given type. For example, one malformed
    weight would cause the whole column to be inferred as string; listing it here nulls only that
    value. `layout` does the same for every column, and names them by position, ignoring the header.

    The files are parsed once and materialized to scratch storage.
    """
    names = list(
        layout
        or _normalize_column_names(make_unique_field_names(read_header(spark, path)))
    )
    type_overrides = {**(layout or {}), **(required_types or {})}
    if missing_columns := sorted(type_overrides.keys() - set(names)):
        raise ValueError(f"the export in {path} lacks the columns {missing_columns}")
    df = read_fields(spark, path, names)
    return (
        with_inferred_types(materialize(df, "fields"), type_overrides) if names else df
    )


def with_inferred_types(
    df: DataFrame, type_overrides: Layout | None = None
) -> DataFrame:
    """Cast string columns to inferred types that hold all of their values without loss.

    Columns in `type_overrides` are widened to the given type. If that is not possible, the original
    strings are parsed as that type, so a value never depends on other records. Columns overridden
    as `string` are left unchanged, which preserves leading zeros in codes such as `007`.
    """
    type_overrides = type_overrides or {}
    cols_to_infer = [
        name for name in df.columns if type_overrides.get(name) != "string"
    ]
    cast_exprs = {}
    for name, inferred_type in infer_column_types(
        df.select(*map(column, cols_to_infer))
    ).items():
        target_type = type_overrides.get(name, inferred_type)
        if can_widen(inferred_type, target_type):
            cast_exprs[name] = column(name).cast(spark_type(target_type))
        else:
            logger.warning(
                "values of %s that are not %s become null", name, target_type
            )
            cast_exprs[name] = parse_as(column(name), target_type)
    return df.withColumns(cast_exprs)


def text_schema(names: Sequence[str]) -> str:
    """Return a DDL schema with a string column for each of `names`."""
    return to_ddl(dict.fromkeys(names, "string"))


def _fields(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    names: Sequence[str],
    options: Mapping[str, str],
) -> DataFrame:
    sep = options.get("sep", CSV_DIALECT["sep"])
    if len(sep) != 1 or options.keys() - {*_SOURCE_OPTIONS, "sep"}:
        reader = reader.options(**{**_FILE_OPTIONS, **CSV_DIALECT, **options})
        return reader.csv(path, schema=text_schema(names))
    line_reader = reader.options(**{**_FILE_OPTIONS, **options, **_WHOLE_LINE_OPTIONS})
    record = split_fields(strip_carriage_return(col("line")), names, sep)
    # The `inline` generator stops downstream filters from re-parsing the line for each field used.
    return line_reader.csv(path, schema="line string").select(inline(array(record)))


def _normalize_column_names(headers: Sequence[str]) -> list[str]:
    """Convert headers to snake case, keeping the original if the result is empty or collides."""
    names = [snake_case(header) for header in headers]
    return [
        name if name and names.count(name) == 1 else header
        for name, header in zip(names, headers)
    ]
