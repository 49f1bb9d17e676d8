"""Derive metadata (WAT) and plain-text (WET) records that reference their source response records.

Header parsing, digest computation and validation, and record assembly run natively in Spark. Only
payload decoding runs in Python. No shuffle is required.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.functions.columns import column, alias_columns
from tallyframe.llm.support.workers import prepare_workers
from tallyframe.llm.warc.payload import parse_payload
from tallyframe.llm.warc.records import (
    get_header,
    format_record,
    record_id,
    sha1_digest,
    parse_message,
)

_PAGE_SCHEMA = (
    "text string, title string, links array<struct<path string, url string, text string>>, "
    "charset string, error string"
)
_TEXT_CONTENT_TYPE_PATTERN = (
    r"(?i)^(text/html|text/plain|application/xhtml\+xml)\s*(;|$)"
)


def build_derivatives(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Build a `metadata` row for each response record, plus a `conversion` row for text payloads.

    The record column is replaced with the derived record. The output adds its `warc_type`,
    `record_id` and `block_digest`, and the response's id (`refers_to`), `target_uri`, `warc_date`,
    HTTP `status`, `payload_digest` and `digests_match` (null unless a Base32 SHA-1 is declared).

    Metadata is JSON containing the response's ordered WARC and HTTP headers, digests, title and
    links. Text is extracted from HTML, plain text and payloads with no content type; an empty
    payload produces empty text. Decoding errors are reported in the metadata.

    Other record types, null records and records with incomplete headers are dropped. Missing fields
    are not filled in. Ids depend only on the response, so reruns and duplicate rows produce
    identical records. Empty input produces an empty DataFrame. Other columns pass through unless
    their names collide with an output column.
    """
    prepare_workers(records.sparkSession)
    other_columns = [name for name in records.columns if name != record_column]
    wrapped = records.select(
        struct(*map(column, other_columns)).alias("others"),
        parse_message(column(record_column)).alias("warc"),
    )
    derived = _build_derived_records(_parse_pages(_parse_responses(wrapped)))
    output_columns = {
        name: col(name) for name in derived.columns if name not in ("others", "record")
    }
    output_columns[record_column] = col("record")
    passthrough_columns = {
        name: col("others")[name]
        for name in other_columns
        if name.lower() not in output_columns
    }
    return derived.select(*alias_columns(passthrough_columns | output_columns))


def _parse_responses(records: DataFrame) -> DataFrame:
    """Return the response records with their parsed `warc` and `http` messages and digests."""

    def is_response(record: Column) -> Column:
        warc_type = get_header(record.fields, "WARC-Type")
        return record.first_line.startswith("WARC/") & (warc_type == "response")

    def digest_matches(header_name: str, digest_column: str) -> Column:
        declared_digest = regexp_substr(
            get_header(warc.fields, header_name), lit("(?i)^sha1:[A-Z2-7]{32}$")
        )
        return lower(declared_digest) == lower(digest_column)

    warc, http = col("warc"), col("http")
    is_http = substring(warc.body, 1, 5) == lit(b"HTTP/")
    status = regexp_extract(http.first_line, r"^\S+ +([0-9]{3})", 1).try_cast("int")
    return (
        # A filter would be pushed below the projection and parse every record twice.
        records.withColumn("warc", explode(F.filter(array(warc), is_response)))
        .withColumn("http", parse_message(when(is_http, warc.body)))
        .withColumns(
            {
                "refers_to": get_header(warc.fields, "WARC-Record-ID"),
                "target_uri": get_header(warc.fields, "WARC-Target-URI"),
                "warc_date": get_header(warc.fields, "WARC-Date"),
                "status": status,
                "content_type": get_header(http.fields, "Content-Type"),
                "source_digest": sha1_digest(warc.body),
                "payload_digest": sha1_digest(coalesce(http.body, warc.body)),
            }
        )
        .withColumn(
            "digests_match",
            least(
                digest_matches("WARC-Block-Digest", "source_digest"),
                digest_matches("WARC-Payload-Digest", "payload_digest"),
            ),
        )
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    """Add a `page` column with the result of `parse_payload`, or null for non-text payloads."""
    page_type = StructType.fromDDL(_PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_type)

    @arrow_udf(page_type)
    def parse_batch(
        payloads: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        rows = zip(
            payloads.to_pylist(), content_types.to_pylist(), encodings.to_pylist()
        )
        pages = [None if row[0] is None else parse_payload(*row) for row in rows]
        return pa.array(pages, arrow_type)

    http = col("http")
    content_type = col("content_type")
    text_payload = when(
        content_type.isNull() | content_type.rlike(_TEXT_CONTENT_TYPE_PATTERN),
        http.body,
    )
    encodings = (
        get_header(http.fields, name)
        for name in ("Transfer-Encoding", "Content-Encoding")
    )
    return responses.withColumn(
        "page", parse_batch(text_payload, content_type, concat_ws(",", *encodings))
    )


def _build_derived_records(pages: DataFrame) -> DataFrame:
    def build_record_id(warc_type: Column) -> Column:
        source_columns = (
            col(name)
            for name in ("refers_to", "target_uri", "warc_date", "source_digest")
        )
        return record_id(concat_ws(" ", warc_type, *source_columns))

    has_text = col("page.text").isNotNull()
    is_metadata = col("warc_type") == "metadata"
    warc_types = when(has_text, lit(["metadata", "conversion"])).otherwise(
        lit(["metadata"])
    )
    block = (
        when(is_metadata, _build_metadata_json())
        .otherwise(col("page.text"))
        .cast("binary")
    )
    concurrent_record_id = when(
        is_metadata & has_text, build_record_id(lit("conversion"))
    )
    media_type = when(is_metadata, "application/json").otherwise(
        "text/plain; charset=utf-8"
    )
    header = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": concurrent_record_id,
        "WARC-Target-URI": col("target_uri"),
        "WARC-Date": col("warc_date"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": media_type,
    }
    return (
        pages.withColumn("warc_type", explode(warc_types))
        .withColumns({"block": block, "record_id": build_record_id(col("warc_type"))})
        .withColumn("block_digest", sha1_digest(col("block")))
        .select(
            *(
                "others",
                "warc_type",
                "record_id",
                "refers_to",
                "target_uri",
                "warc_date",
                "status",
            ),
            *("payload_digest", "digests_match", "block_digest"),
            format_record(header, col("block")).alias("record"),
        )
    )


def _build_metadata_json() -> Column:
    """Build the JSON envelope. Headers are lists of name-value pairs because names may repeat."""

    def build_struct(fields: Mapping[str, Column]) -> Column:
        return struct(*alias_columns(fields))

    warc = col("warc")
    http = col("http")
    page = col("page")
    response = {
        "Response-Message": build_struct(
            {"Status": col("status"), "Line": http.first_line}
        ),
        "Headers": http.fields,
        "Entity-Length": length(http.body),
        "Entity-Digest": col("payload_digest"),
        "Charset": page.charset,
        "Error": page.error,
        "HTML-Metadata": build_struct(
            {"Head": build_struct({"Title": page.title}), "Links": page.links}
        ),
    }
    payload = {
        "Actual-Content-Length": length(warc.body),
        "Block-Digest": col("source_digest"),
        "Digests-Match": col("digests_match"),
        "HTTP-Response-Metadata": when(http.body.isNotNull(), build_struct(response)),
    }
    envelope = {
        "Format": warc.first_line,
        "WARC-Header-Metadata": warc.fields,
        "Payload-Metadata": build_struct(payload),
    }
    return to_json(build_struct({"Envelope": build_struct(envelope)}))
