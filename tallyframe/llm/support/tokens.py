"""Vectorized tokenization and word hashing for batches of text within a task.

Ragged arrays are stored flattened: segment `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separator byte lookup tables. Both sets are ASCII-only, so multi-byte characters are never split.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
NON_ALPHANUMERIC = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts."""

    data: np.ndarray
    """The UTF-8 bytes of all texts, each followed by a space."""
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Segment offsets that group the words by text."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        offsets = counts_to_offsets((lengths + 7) // 8)
        word_ids = segment_ids(offsets)
        chunk_starts = self.starts[word_ids] + 8 * segment_positions(offsets)
        chunks = (
            uint64_view[chunk_starts]
            & _BYTE_MASKS[(self.ends[word_ids] - chunk_starts).clip(max=8)]
        )
        return mix64(hash_segments(chunks, offsets) + lengths.astype(np.uint64))

    def truncated(self, length: int) -> "Words":
        """Return a copy with each word truncated to at most `length` code points."""
        lead_bytes = np.flatnonzero(self.data & 0xC0 != 0x80)
        max_ends = lead_bytes.take(
            np.searchsorted(lead_bytes, self.starts) + length, mode="clip"
        )
        return replace(self, ends=np.minimum(self.ends, max_ends))

    def code_points_before(
        self, text_index: int, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given text."""
        start, end = self.text_starts[text_index : text_index + 2]
        lead_bytes = np.flatnonzero(self.data[start:end] & 0xC0 != 0x80)
        return np.searchsorted(lead_bytes, byte_offsets - start)


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Split each text into words, treating null texts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts) if lower else texts, empty, space
    )
    text_starts = counts_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, text_starts[-1])
    boundaries = np.flatnonzero(np.diff(separators[data], prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate seeded pseudorandom 64-bit values that are reproducible across library versions."""
    return mix64(
        mix64(np.array([seed], np.uint64))
        + np.arange(count, dtype=np.uint64) * _GOLDEN_GAMMA
    )


def hash_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each segment, or 0 for an empty segment."""
    return sum_segments(
        mix64(values ^ mix64(segment_positions(offsets).astype(np.uint64))), offsets
    )


def rolling_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Rabin-Karp hashes of all windows of `width` values per segment, and their offsets.

    A window's hash is the polynomial of its values evaluated at `base` (which must be odd), modulo
    2**64. It is computed as the difference of two prefix sums, so the cost is independent of `width`.
    """
    window_offsets = counts_to_offsets((np.diff(offsets) - width + 1).clip(min=0))
    starts = offsets[segment_ids(window_offsets)] + segment_positions(window_offsets)
    powers, inverse_powers = (
        np.full(len(values), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (values * powers).cumsum()])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[
        starts
    ], window_offsets


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word n-grams of each text, including duplicates, and their offsets.

    A text with fewer than `width` words, including an empty text, produces a single n-gram.
    """
    hashes = words.hashes()
    window_hashes, _ = rolling_hashes(hashes, words.offsets, width, int(_GOLDEN_GAMMA))
    counts = (words.counts - width + 1).clip(min=1)
    is_short = words.counts < width
    is_whole_text = np.repeat(is_short, counts)
    ngrams = np.empty(len(is_whole_text), np.uint64)
    ngrams[~is_whole_text] = window_hashes
    short_text_hashes = hashes[np.repeat(is_short, words.counts)]
    ngrams[is_whole_text] = hash_segments(
        short_text_hashes, counts_to_offsets(words.counts[is_short])
    )
    return mix64(ngrams), counts_to_offsets(counts)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each segment in ascending order, and their offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    mask = run_starts(sorted_values)
    mask[offsets[offsets < len(sorted_values)]] = True
    return sorted_values[mask], filter_offsets(mask, offsets)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def filter_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the segment offsets after filtering the elements by a boolean mask."""
    return np.searchsorted(np.flatnonzero(mask), offsets)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    prefix_sums = values.cumsum()
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from segments, reinterpreting uint64 as Spark's signed longs."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(lengths)
