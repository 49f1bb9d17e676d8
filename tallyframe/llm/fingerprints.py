"""I-Match document fingerprints (Chowdhury et al. 2002; Kolcz et al. 2004).

Very common terms are uninformative, and very rare ones are often noise. I-Match keeps the distinct
terms within an inverse document frequency (IDF) range, then sorts and hashes them. Changing a
single term changes that hash, so a fingerprint also includes hashes over random subsets of the
lexicon. An edit only affects the subsets that contain an edited term.

Subset sizes decrease geometrically to cover any text length and edit size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    log,
    transform,
    when,
    zip_with,
)

from tallyframe.functions.columns import column
from tallyframe.llm.support import tokens
from tallyframe.llm.support.text import sanitize_utf8
from tallyframe.llm.support.workers import prepare_workers
from tallyframe.storage.scratch import materialize

# Keep terms that occur in at most 1 in 20 documents and at least 1 in 10,000.
MIN_IDF, MAX_IDF = math.log(20), math.log(10_000)
# Subset 0 is the whole lexicon, and subsets halve in size every `SUBSETS_PER_HALVING` steps.
# Two texts that share half their terms have about a 1 in 2**8 chance of matching on no subset.
SUBSETS = 128
SUBSETS_PER_HALVING = 8


def fit_lexicon(
    docs: DataFrame,
    text_column: str = "text",
    *,
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
    max_terms: int = 8_000_000,
) -> np.ndarray:
    """Return the sorted hashes of the terms with an IDF between `min_idf` and `max_idf`.

    IDF is log(document count / document frequency). Every row counts as a document, including null,
    empty and duplicate texts. Terms are lowercased alphanumeric tokens.

    Regardless of corpus size, the lexicon has at most exp(`max_idf`) times the average number of
    distinct terms per document. Exceeding `max_terms` raises ValueError instead of truncating.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(sanitize_utf8(column(text_column)).alias("text"))
    partial_counts = texts.mapInArrow(_count_terms, "term bigint, documents bigint")
    doc_freqs = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents")
    )
    # The tolerance keeps terms exactly on a bound from being lost to floating-point rounding.
    idf = log(texts.count() / col("documents"))
    in_range = doc_freqs.where(idf.between(min_idf - 1e-12, max_idf + 1e-12))
    terms = materialize(in_range.select("term"), "lexicon")
    if (size := terms.count()) > max_terms:
        raise ValueError(
            f"the band holds {size} terms; lower max_idf or raise max_terms"
        )
    return np.sort(terms.toArrow()["term"].to_numpy())


class Fingerprinter:
    """Compute I-Match fingerprints, which are only comparable for the same lexicon and seed.

    If a text has fewer than `min_terms` lexicon terms, or they make up less than `min_share` of its
    terms, all of its terms are used instead. Without this fallback, a few incidental terms would
    represent a short text, or one duplicated so often that its terms fall below the IDF range.
    """

    def __init__(
        self,
        spark: SparkSession,
        lexicon: np.ndarray,
        min_terms: int = 5,
        min_share: float = 0.25,
        seed: int = 1,
    ):
        prepare_workers(spark)
        lexicon_bc = spark.sparkContext.broadcast(pd.Index(lexicon.view(np.uint64)))

        @arrow_udf("array<bigint>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return _subset_hashes(
                *_filter_lexicon_terms(texts, lexicon_bc.value, min_terms, min_share),
                seed,
            )

        self._fingerprint = fingerprint

    def __call__(self, text: Column) -> Column:
        """Return one hash per subset: 64 bits for the whole lexicon and 32 bits for the others.

        A subset with none of the text's terms hashes to 0, so null or empty text gives all zeros.
        The fingerprint depends only on the text.
        """
        return self._fingerprint(sanitize_utf8(text))


def add_fingerprints(
    docs: DataFrame, text_column: str = "text", out: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint column `out`, using a lexicon fitted on `docs` with default settings.

    Ids are ignored. Duplicate texts get identical fingerprints; null or empty text gets all zeros.

    Text is never truncated, and empty input produces an empty result. An existing `out` column is
    overwritten, and other columns pass through.
    """
    fingerprinter = Fingerprinter(docs.sparkSession, fit_lexicon(docs, text_column))
    return docs.withColumn(out, fingerprinter(column(text_column)))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two term sets from their fingerprints.

    When subset sizes halve every k steps, sets with similarity J have a non-empty match on about
    -k * log2(1 - J) subsets, regardless of set size. Identical fingerprints return exactly 1.
    """
    matches = zip_with(left, right, lambda x, y: (x != 0) & (x == y))
    num_matches = F.size(array_remove(matches, False))
    return when(left == right, 1.0).otherwise(
        1 - F.pow(0.5, num_matches / SUBSETS_PER_HALVING)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal values."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), ":")


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokens.split_words(texts, tokens.NON_ALPHANUMERIC, lower=True)
    return tokens.distinct_per_segment(words.hashes(), words.offsets)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = np.unique(_distinct_terms(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "documents": counts})


def _filter_lexicon_terms(
    texts: pa.Array, lexicon: pd.Index, min_terms: int, min_share: float
) -> tuple[np.ndarray, np.ndarray]:
    terms, offsets = _distinct_terms(texts)
    mask = lexicon.get_indexer(terms) >= 0
    num_matched = tokens.sum_segments(mask, offsets)
    num_terms = np.diff(offsets)
    mask |= np.repeat(
        (num_matched < min_terms) | (num_matched < min_share * num_terms), num_terms
    )
    return terms[mask], tokens.filter_offsets(mask, offsets)


def _subset_hashes(terms: np.ndarray, offsets: np.ndarray, seed: int) -> pa.ListArray:
    num_texts = len(offsets) - 1
    hashes = np.empty((num_texts, SUBSETS), np.uint64)
    for subset, multiplier in enumerate(tokens.random_uint64(seed, SUBSETS) | 1):
        hash_threshold = int(2 ** (64 - subset / SUBSETS_PER_HALVING)) - 1
        indices = np.flatnonzero(terms * multiplier <= hash_threshold)
        hashes[:, subset] = tokens.hash_segments(
            terms[indices], np.searchsorted(indices, offsets)
        )
    hashes[:, 1:] >>= 32
    return tokens.list_array(hashes.ravel(), SUBSETS * np.arange(num_texts + 1))
