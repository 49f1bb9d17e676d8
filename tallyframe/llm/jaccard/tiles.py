"""Verify a tile's candidate pairs on their full n-gram sets within a single task.

A tile contains the texts in blocks `low` and `high` of a neighbourhood, which may be the same block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyframe.llm.jaccard.sketches import SimilarityConfig, build_ngram_sets
from tallyframe.llm.support import tokens


def spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the component root and link count of each text that has a match in the tile.

    `root` is the component's smallest node, and `links` counts matching rows, including duplicates.
    """
    tile = tile.sort_by("block")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for row, matches, _ in _iter_similar_rows(tile, similarity):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        roots_to_merge = np.unique(np.append(roots[matches], roots[row]))
        roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def find_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the ids and Jaccard similarity of each matching pair assigned to the tile."""
    tile = tile.sort_by("block")
    empty_result = (0, np.zeros(0, np.int64), np.zeros(0))
    rows, matches, scores = zip(empty_result, *_iter_similar_rows(tile, similarity))
    left = np.repeat(rows, list(map(len, matches)))
    right = np.concatenate(matches)
    ids = tile["text_id"]
    jaccard = np.concatenate(scores)
    return pa.table(
        {"left_id": ids.take(left), "right_id": ids.take(right), "jaccard": jaccard}
    )


def compare_with_pivot(block: pa.Table, gram_words: int) -> pa.Table:
    """Return each text's `size`, its `jaccard` with the pivot and `extra` n-grams the pivot lacks.

    The pivot is the block's only row with `is_lent` set. Its own `extra` holds all of its n-grams.
    """
    ngrams, offsets = build_ngram_sets(block["text"].combine_chunks(), gram_words)
    sizes = np.diff(offsets)
    is_pivot_row = np.repeat(block["is_lent"].to_numpy(), sizes)
    in_pivot = np.isin(ngrams, ngrams[is_pivot_row])
    overlap = tokens.sum_segments(in_pivot, offsets)
    is_extra = is_pivot_row | ~in_pivot
    return pa.table(
        {
            **{name: block[name] for name in ("node", "clique", "copies", "is_lent")},
            "size": sizes,
            "jaccard": overlap / (sizes + np.count_nonzero(is_pivot_row) - overlap),
            "extra": tokens.list_array(
                ngrams[is_extra], tokens.filter_offsets(is_extra, offsets)
            ),
        }
    )


def _iter_similar_rows(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, later matching rows, Jaccard scores). The tile must be sorted by block."""
    num_rows = tile.num_rows
    is_diagonal = tile["low"][0] == tile["high"][0]
    low_block_size = np.count_nonzero(
        tile["block"].to_numpy() == tile["low"][0].as_py()
    )
    bands = tokens.flat_values(tile["bands"])[0].reshape(num_rows, -1)
    own_bands, own_offsets = tokens.flat_values(tile["own_bands"])
    cliques = tile["clique"].fill_null(-1).to_numpy()
    is_own_band = np.zeros(bands.shape, bool)
    is_own_band[tokens.segment_ids(own_offsets), own_bands] = True

    ngrams, ngram_offsets = build_ngram_sets(
        tile["text"].combine_chunks(), similarity.gram_words
    )
    deltas, offsets = _delta_encode_sets(ngrams, ngram_offsets)
    sizes = np.diff(ngram_offsets)
    delta_sizes = np.diff(offsets)
    last_seen_row = np.full(len(ngrams), -1, np.int32)
    for row in range(low_block_size):
        start = row + 1 if is_diagonal else low_block_size
        collisions = bands[start:] == bands[row]
        is_candidate = (
            collisions.any(axis=1) & is_own_band[row, collisions.argmax(axis=1)]
        )
        if cliques[row] >= 0:
            is_candidate &= cliques[start:] != cliques[row]
        if not is_candidate.any():
            continue
        last_seen_row[deltas[offsets[row] : offsets[row + 1]]] = row
        in_both = last_seen_row[deltas[offsets[start] :]] == row
        delta_overlap = tokens.sum_segments(in_both, offsets[start:] - offsets[start])
        sym_diff_sizes = delta_sizes[row] + delta_sizes[start:] - 2 * delta_overlap
        total_sizes = sizes[row] + sizes[start:]
        jaccard = (total_sizes - sym_diff_sizes) / (total_sizes + sym_diff_sizes)
        matches = np.flatnonzero(is_candidate & (jaccard >= similarity.threshold))
        if len(matches):
            yield row, start + matches, jaccard[matches]


def _delta_encode_sets(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as its symmetric difference from the n-grams found in a majority of the sets.

    N-grams are mapped to zero-based ids. The encoding preserves the symmetric difference between
    any two sets, and for near-duplicates the deltas are much smaller than the original sets.
    """
    _, ngram_ids, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    majority_ids = np.flatnonzero(2 * counts > len(offsets) - 1)
    id_sets = np.split(ngram_ids, offsets[1:-1])
    deltas = [
        np.setxor1d(id_set, majority_ids, assume_unique=True) for id_set in id_sets
    ]
    return np.concatenate(deltas), tokens.counts_to_offsets(
        np.array(list(map(len, deltas)))
    )
