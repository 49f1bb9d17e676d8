"""Column expressions for tokenizing text, locating regex matches and replacing spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column
from tallyframe.llm.support.arrays import let, merge_intervals, prefix_scan

# A token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and non-ASCII characters. The equivalent negated character class
# would take three times as long to match.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(column(name), lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences, which Spark tolerates but Arrow and Python reject."""
    return make_valid_utf8(text)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash to distinguish rows with null or duplicate ids.

    The digest is nullable to match its schema once persisted. Otherwise, joining with persisted
    keys would add a cast, and a subsequent group-by on the key would trigger another shuffle.
    """
    text = column(text_column)
    digest = when(text.isNotNull(), xxhash64(text))
    return struct(column(id_column).alias("id"), digest.alias("digest"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so that character offsets are preserved."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalized_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def count_normalized_words(text: Column) -> Column:
    """Count the `normalized_words` without the cost of lowercasing the text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def count_whitespace_tokens(text: Column) -> Column:
    """Count whitespace-delimited tokens."""
    return regexp_count(text, lit(WHITESPACE_TOKEN_PATTERN)).cast("bigint")


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches as `(start, end, value)` structs.

    `pattern` must not match the empty string. Spark only reports the position of the first match,
    so offsets are computed as cumulative sums of `length_fn` over the gaps and matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length_fn(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 for `substring_utf32`. Indexing UTF-8 requires a scan from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Decode code points `[start, end)` of `encode_utf32` output, clamped to the text length."""
    span_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
    # Prepend a BOM so that decoding does not strip a leading U+FEFF from the substring.
    return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each `(start, end, ...)` span in the text with `replacement(span)`.

    Spans use code point offsets and must be sorted by start. Overlapping spans are merged into
    the first.
    """

    def apply_replacements(encoded: Column, merged: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = substring_utf32(
                encoded, coalesce(get(merged, i - 1).end, lit(0)), span.start
            )
            return concat(prefix, replacement(span))

        suffix = substring_utf32(
            encoded, element_at(merged, -1).end, shiftright(length(encoded), 2)
        )
        return concat(array_join(transform(merged, build_segment), ""), suffix)

    replaced = let(
        encode_utf32(text),
        lambda encoded: let(
            merge_intervals(spans), lambda merged: apply_replacements(encoded, merged)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
