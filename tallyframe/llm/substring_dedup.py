"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-size sliding window of words gets two Rabin-Karp hashes: one selects its bucket, and the
other is its key within that bucket. Spark groups windows by bucket, and for each key, occurrences
outside the smallest document id are marked as duplicates. The duplicates are joined back to their
documents and merged into maximal word intervals.

Bucket size is fixed and the bucket count scales with the corpus, so the hash collision probability
per window stays near 2**-44 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from tallyframe.functions.columns import column, unique_column_name
from tallyframe.llm.support import tokens
from tallyframe.llm.support.groups import get_shuffle_partitions
from tallyframe.llm.support.text import sanitize_utf8
from tallyframe.llm.support.workers import prepare_workers
from tallyframe.storage.scratch import materialize

WINDOW_WORDS = 13
TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Odd multipliers with well-distributed bits.
_KEY_BASE = 0xD1342543DE82EF95
_BUCKET_BASE = 0xAF251AF3B0F025B5
# Pack windows into arrays for the shuffle; one row per window would be several times larger.
_PACKED_WINDOWS_SCHEMA = (
    "bucket bigint, repeated boolean, ids array<bigint>, keys array<bigint>"
)
_DUPLICATES_SCHEMA = "id bigint, keys array<bigint>"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>"


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the original
    text, before any removal. Adds `n_words`, `n_removed` and `removed` (the maximal intervals of
    removed words). Whitespace is preserved unless it follows a removed word.

    Windows repeated only within one id are kept, so rows that share an id are not deduplicated
    against each other. Rows with a null id are excluded from matching. Null texts stay null, and
    texts shorter than a window are kept in full.

    Texts are hashed without truncation, and empty input produces an empty DataFrame. Existing
    columns with the same name as an output column are overwritten; others are preserved.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, got {window_words}")
    prepare_workers(docs.sparkSession)
    text = sanitize_utf8(column(text_column))
    texts = docs.select(column(id_column).cast("bigint"), text).toDF("id", "text")
    duplicates = _find_duplicate_windows(texts.dropna(), window_words, bucket_bytes)

    @arrow_udf(_RESULT_SCHEMA)
    def deduplicate_batch(batch: pa.Array, duplicate_keys: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(batch, duplicate_keys, window_words)

    join_key, keys_col, result_col = (
        unique_column_name(prefix, docs.columns) for prefix in ("id", "keys", "result")
    )
    fields = {
        name: col(result_col)[name] for name in ("n_words", "n_removed", "removed")
    }
    return (
        docs.join(
            duplicates.toDF(join_key, keys_col),
            column(id_column) == col(join_key),
            "left",
        )
        .withColumn(result_col, deduplicate_batch(text, col(keys_col)))
        .withColumns({text_column: col(result_col).text, **fields})
        .drop(join_key, keys_col, result_col)
    )


def _find_duplicate_windows(
    texts: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    """Return each `id` with duplicates and the `keys` of the windows it shares with smaller ids."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(text_bytes // bucket_bytes + 1, get_shuffle_partitions(texts))

    def find_duplicates(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(parcels, buckets, patience=bucket_bytes // 4)

    windows = texts.mapInArrow(
        partial(_pack_windows, width=width, buckets=buckets), _PACKED_WINDOWS_SCHEMA
    )
    duplicates = windows.groupBy("bucket").applyInArrow(
        find_duplicates, _PACKED_WINDOWS_SCHEMA
    )
    return materialize(
        duplicates.groupBy("bucket").applyInArrow(
            _group_keys_by_id, _DUPLICATES_SCHEMA
        ),
        "repeats",
    )


def _pack_windows(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each batch's windows into buckets.

    Only one occurrence of a window per batch is sent to its bucket, which avoids skew from passages
    shared by many documents. Known duplicates are partitioned by document id instead.
    """
    for batch in batches:
        words = tokens.split_words(batch["text"], tokens.WHITE_SPACE)
        hashes = words.hashes()
        keys, offsets = tokens.rolling_hashes(hashes, words.offsets, width, _KEY_BASE)
        bucket_hashes, _ = tokens.rolling_hashes(
            tokens.mix64(hashes), words.offsets, width, _BUCKET_BASE
        )
        ids = batch["id"].to_numpy()[tokens.segment_ids(offsets)]
        is_first, is_duplicate = _flag_first_and_duplicates(keys, ids)
        yield _build_packed_batch(
            keys[is_first], ids[is_first], buckets, bucket_hashes[is_first]
        )
        yield _build_packed_batch(keys[is_duplicate], ids[is_duplicate], buckets)


def _find_bucket_duplicates(
    parcels: Iterator[pa.RecordBatch], buckets: int, patience: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's duplicate windows, partitioned by document id.

    Once more than `patience` new windows accumulate, the buffer is compacted to the first
    occurrence of each key, so memory scales with distinct windows rather than total occurrences.
    """
    buffer = [np.zeros((2, 0), np.int64)]
    n_pending = 0

    def flush_duplicates() -> pa.RecordBatch:
        windows = np.concatenate(buffer, axis=1)
        buffer.clear()
        is_first, is_duplicate = _flag_first_and_duplicates(*windows)
        buffer.append(windows[:, is_first])
        return _build_packed_batch(*windows[:, is_duplicate], buckets)

    for batch in parcels:
        yield _build_packed_batch(
            *_unpack_windows(batch.filter(batch["repeated"])), buckets
        )
        buffer.append(_unpack_windows(batch.filter(pc.invert(batch["repeated"]))))
        n_pending += buffer[-1].shape[1]
        if n_pending > patience:
            yield flush_duplicates()
            n_pending = 0
    yield flush_duplicates()


def _flag_first_and_duplicates(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each key with its smallest id, and all with larger ids."""
    order = np.argsort(keys)
    starts = np.flatnonzero(tokens.run_starts(keys[order]))
    counts = np.diff(starts, append=len(keys))
    sorted_ids = ids[order]
    has_larger_id = sorted_ids > np.repeat(
        np.minimum.reduceat(sorted_ids, starts), counts
    )
    is_first, is_duplicate = np.zeros((2, len(keys)), bool)
    is_first[np.minimum.reduceat(np.where(has_larger_id, len(keys), order), starts)] = (
        True
    )
    is_duplicate[order[has_larger_id]] = True
    return is_first, is_duplicate


def _group_by_label(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort `labels`, the distinct labels and their group offsets."""
    order = np.argsort(labels, kind="stable")
    starts = np.flatnonzero(tokens.run_starts(labels[order]))
    return order, labels[order[starts]], np.append(starts, len(labels))


def _build_packed_batch(
    keys: np.ndarray,
    ids: np.ndarray,
    buckets: int,
    bucket_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack windows into one row per bucket, partitioning by `bucket_hashes`.

    If `bucket_hashes` is None, the windows are flagged as duplicates and partitioned by id.
    """
    bucket_ids = (
        tokens.mix64(ids.view(np.uint64) if bucket_hashes is None else bucket_hashes)
        % buckets
    )
    order, distinct_buckets, offsets = _group_by_label(
        bucket_ids.astype(np.min_scalar_type(buckets))
    )
    return pa.record_batch(
        {
            "bucket": distinct_buckets.astype(np.int64),
            "repeated": np.full(len(distinct_buckets), bucket_hashes is None),
            "ids": tokens.list_array(ids[order], offsets),
            "keys": tokens.list_array(keys[order], offsets),
        }
    )


def _unpack_windows(parcels: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([tokens.flat_values(parcels[name])[0] for name in ("keys", "ids")])


def _group_keys_by_id(parcels: pa.Table) -> pa.Table:
    keys, ids = _unpack_windows(parcels)
    order, distinct_ids, offsets = _group_by_label(ids)
    return pa.table(
        {"id": distinct_ids, "keys": tokens.list_array(keys[order], offsets)}
    )


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_keys: pa.Array, width: int
) -> pa.StructArray:
    words = tokens.split_words(texts, tokens.WHITE_SPACE)
    keys, offsets = tokens.rolling_hashes(
        words.hashes(), words.offsets, width, _KEY_BASE
    )
    duplicates, duplicate_offsets = tokens.flat_values(duplicate_keys)
    deduped_texts = texts.to_pylist()
    intervals = [np.zeros((0, 2), np.int64)]
    counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(
        (np.diff(duplicate_offsets) > 0) & (np.diff(offsets) > 0)
    ):
        row_keys = keys[offsets[row] : offsets[row + 1]].view(np.int64)
        row_duplicates = np.sort(
            duplicates[duplicate_offsets[row] : duplicate_offsets[row + 1]]
        )
        is_duplicate = (
            row_duplicates.take(np.searchsorted(row_duplicates, row_keys), mode="clip")
            == row_keys
        )
        intervals.append(_merge_windows(np.flatnonzero(is_duplicate), width))
        counts[row] = len(intervals[-1])
        deduped_texts[row] = _remove_word_intervals(words, row, intervals[-1])
    (start, end), interval_offsets = np.concatenate(
        intervals
    ).T, tokens.counts_to_offsets(counts)
    removed = tokens.struct_array(
        start=start.astype(np.int32), end=end.astype(np.int32)
    )
    return tokens.struct_array(
        text=pa.array(deduped_texts, pa.string()),
        n_words=words.counts,
        n_removed=tokens.sum_segments(end - start, interval_offsets),
        removed=tokens.list_array(removed, interval_offsets),
    )


def _merge_windows(starts: np.ndarray, width: int) -> np.ndarray:
    """Merge overlapping or adjacent windows into intervals. `starts` must be sorted ascending."""
    is_interval_start = np.diff(starts, prepend=-width - 1) > width
    return np.column_stack(
        [starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + width]
    )


def _remove_word_intervals(words: tokens.Words, row: int, intervals: np.ndarray) -> str:
    start = words.text_starts[row]
    end = words.text_starts[row + 1] - 1
    word_starts = np.append(
        words.starts[words.offsets[row] : words.offsets[row + 1]], end
    )
    bounds = [start, *word_starts[intervals.ravel()], end]
    return b"".join(
        words.data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])
    ).decode()
