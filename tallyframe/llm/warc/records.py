"""Column expressions for parsing WARC records and HTTP messages and for serializing records.

A record is stored as bytes: its header, a blank line and its content block, without the two line
endings that follow it in a file.
"""

import string
import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    conv,
    decode,
    format_string,
    get,
    instr,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha1,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
)

from tallyframe.llm.support.arrays import let

VERSION = "WARC/1.1"
LINE_END = "\r\n"

_DIGITS_BASE_32 = (string.digits + string.ascii_uppercase)[:32]
_ALPHABET_BASE_32 = string.ascii_uppercase + "234567"


def parse_message(message: Column) -> Column:
    """Parse a message into its `first_line`, `(name, value)` header `fields` and `body`.

    Field order and duplicates are preserved, and folded lines are unfolded. All three are null
    if no blank line follows the header.
    """

    def parse_field(line: Column) -> Column:
        value = substring(line, instr(line, ":") + 1, octet_length(line))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"),
            btrim(value, lit(" \t")).alias("value"),
        )

    def split_message(header_size: Column) -> Column:
        header = make_valid_utf8(substring(message, 1, header_size).cast("string"))
        unfolded = regexp_replace(header, r"\r?\n[ \t]+", " ")
        lines = regexp_extract_all(unfolded, lit(r"[^\r\n]+"), 0)

        def build_struct(header_lines: Column) -> Column:
            field_lines = F.filter(
                header_lines, lambda line, i: (i > 0) & line.contains(":")
            )
            return struct(
                get(header_lines, 0).alias("first_line"),
                transform(field_lines, parse_field).alias("fields"),
                substr(message, header_size + 1).alias("body"),
            )

        return let(lines, build_struct)

    # Decode as Latin-1 so that character offsets equal byte offsets.
    raw_header = regexp_substr(decode(message, "ISO-8859-1"), lit(r"(?s)\A.*?\n\r?\n"))
    return let(length(raw_header), split_message)


def get_header(fields: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    return get(
        F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0
    ).value


def sha1_digest(data: Column) -> Column:
    """Return the SHA-1 digest in WARC format: `sha1:` followed by 32 Base32 characters."""

    def encode(hex_digest: Column) -> Column:
        groups = (substring(hex_digest, start, 10) for start in (1, 11, 21, 31))
        digits = concat(*(lpad(conv(group, 16, 32), 8, "0") for group in groups))
        return concat(
            lit("sha1:"), translate(digits, _DIGITS_BASE_32, _ALPHABET_BASE_32)
        )

    return let(sha1(data), encode)


def record_id(name: Column) -> Column:
    """Return a deterministic record ID: the UUIDv5 of `name` in the URL namespace, as a URN."""

    def format_urn(digest: Column) -> Column:
        variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            substring(digest, *span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(
        sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))), format_urn
    )


def format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, appending `Content-Length` and omitting null header fields.

    Line breaks in values are replaced with spaces to prevent header injection.
    """
    header_fields = {**fields, "Content-Length": length(block).cast("string")}
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, r"[\r\n]", " "))
        for name, value in header_fields.items()
    ]
    header = concat_ws(LINE_END, lit(VERSION), *lines, lit(LINE_END))
    return concat(header.cast("binary"), block)
