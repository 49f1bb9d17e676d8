"""Similarity settings and MinHash sketches for LSH candidate generation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyframe.llm.support import tokens


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Text is split on ASCII whitespace and lowercased. A text with fewer than `gram_words` words
    becomes a single n-gram, so null and blank texts are duplicates only of each other.
    """

    threshold: float = 0.8
    gram_words: int = 5
    target_recall: float = 0.999999
    """Minimum probability of finding a pair at the threshold. Recall is higher above it."""
    max_hashes: int = 320
    block_grams: int = 500_000
    """Approximate number of n-grams per block. A task holds two blocks at a time."""
    seed: int = 1

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.gram_words > 0
        ):
            raise ValueError(
                f"threshold, target_recall or gram_words is out of range: {self}"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) meeting `target_recall` with the fewest false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (
                    1 - (1 - self.threshold**rows_per_band) ** num_bands
                    >= self.target_recall
                ):
                    return num_bands, rows_per_band
        raise ValueError(f"max_hashes is too small to reach the target recall: {self}")


def build_ngram_sets(texts: pa.Array, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as a flat array with per-text offsets."""
    words = tokens.split_words(texts, tokens.WHITE_SPACE, lower=True)
    return tokens.distinct_per_segment(*tokens.shingles(words, gram_words))


def sketch_texts(
    texts: pa.Array, similarity: SimilarityConfig, num_bands: int, rows_per_band: int
) -> pa.StructArray:
    """Compute the digest, size and MinHash band hashes of each text's n-gram set."""
    ngrams, offsets = build_ngram_sets(texts, similarity.gram_words)
    ngrams_u32 = ngrams.astype(np.uint32)
    multipliers = (
        tokens.random_uint64(similarity.seed, num_bands * rows_per_band).astype(
            np.uint32
        )
        | 1
    )
    signature = np.empty((len(texts), num_bands * rows_per_band), np.uint64)
    for hash_index, multiplier in enumerate(multipliers):
        signature[:, hash_index] = np.minimum.reduceat(
            ngrams_u32 * multiplier, offsets[:-1]
        )
    # Mix in the hash index so that equal values in different bands map to different buckets.
    signature |= np.arange(num_bands * rows_per_band, dtype=np.uint64) << 32
    band_hashes = tokens.mix64(signature).reshape(-1, rows_per_band).sum(axis=1)
    digest = tokens.struct_array(
        high=tokens.sum_segments(ngrams, offsets).view(np.int64),
        low=tokens.sum_segments(tokens.mix64(ngrams), offsets).view(np.int64),
    )
    text_bands = tokens.list_array(band_hashes, num_bands * np.arange(len(texts) + 1))
    return tokens.struct_array(digest=digest, size=np.diff(offsets), bands=text_bands)
