"""Read and write WARC files using Spark's text source and sink, which preserve raw bytes."""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.functions.columns import column
from tallyframe.llm.support.workers import BATCH_BYTES, prepare_workers

_RECORD_START, _RECORD_END = b"WARC/", b"\r\n\r\n"
_LENGTH_FIELD = re.compile(
    rb"\ncontent-length[ \t]*:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "record": pa.binary(), "error": pa.string()}
)


def read_warc(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read uncompressed or `.gz` WARC files into rows of file `path` and raw `record` bytes.

    Files are streamed, so a task holds only a few records in memory. Malformed or incomplete records
    produce a row with an `error` instead. Corrupt compressed files fail the job unless `options`,
    which are passed to Spark's text source, enable `ignoreCorruptFiles`.

    Large uncompressed files are split across tasks. If an input split ends inside a record that
    contains a nested WARC file, that record is reported as truncated ("cut short").
    """
    prepare_workers(spark)
    delimiter = (_RECORD_END + _RECORD_START).decode()
    chunks = spark.read.options(**options).text(path, lineSep=delimiter)
    chunks_with_metadata = chunks.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    return chunks_with_metadata.toDF("path", "start", "piece").mapInArrow(
        _read, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_warc(
    records: DataFrame,
    path: str,
    record_column: str = "record",
    compression: str = "gzip",
) -> None:
    """Write records to a new directory, one file per partition. Null records are skipped.

    Compression is applied per file, so records can be read sequentially but not by offset.
    """
    non_null_records = records.where(column(record_column).isNotNull())
    lines = non_null_records.select(column(record_column).cast("string"))
    lines.write.text(path, compression=compression, lineSep=_RECORD_END.decode())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for (path, split_start), split_chunks in groupby(
        chunks, lambda chunk: (chunk["path"], chunk["start"])
    ):
        for record, error in _reassemble_records(
            (chunk["piece"] for chunk in split_chunks), split_start == 0
        ):
            rows.append({"path": path, "record": record, "error": error})
            buffered_bytes += len(record or error)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _reassemble_records(
    chunks: Iterator[bytes], is_first_split: bool
) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield `(record, error)` pairs from chunks that were split on the record delimiter.

    A content block may contain the delimiter, so chunks are concatenated up to the declared length.
    """
    for index, chunk in enumerate(chunks):
        record = bytearray(
            chunk if is_first_split and index == 0 else _RECORD_START + chunk
        )
        header_size = record.find(_RECORD_END) + len(_RECORD_END)
        length_match = _LENGTH_FIELD.search(record[:header_size])
        if not (record.startswith(_RECORD_START) and length_match):
            yield None, "no header with a length"
            continue
        expected_size = header_size + int(length_match[1])
        while (
            len(record) < expected_size
            and (next_chunk := next(chunks, None)) is not None
        ):
            record += _RECORD_END + _RECORD_START + next_chunk
        if len(record) < expected_size:
            yield None, "cut short"
        elif record[expected_size:].strip():
            yield None, "longer than its stated length"
        else:
            yield bytes(record[:expected_size]), None
