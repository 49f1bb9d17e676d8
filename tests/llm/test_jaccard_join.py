import random

import pytest

from tallyframe.llm.jaccard import join
from tallyframe.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tallyframe.llm.jaccard.sketches import SimilarityConfig
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.samples import DOCS_SCHEMA, replace_random_words, random_words, text


def make_corpus() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate test cases.

    Includes a large, loosely connected cluster, a transitive chain, exact duplicates,
    a shared passage, a pair exactly at the 0.8 threshold and very short texts.
    """
    base = random_words(1, 120)
    chain = random_words(2, 300)
    passage = random_words(3, 60)
    boundary = random_words(4, 54)
    texts = [text(replace_random_words(base, i % 5, i)) for i in range(70)]
    texts += [text(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [text(passage, random_words(100 + i, 3 * i)) for i in range(20)]
    texts += [
        text(boundary),
        text(boundary[:44]),
        text(boundary).upper(),
        texts[3],
        texts[3],
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "one",
        "one two",
        "two one",
        text(random_words(5, 30_000)),
    ]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_grams", [500_000, 4000])
def test_clusters_and_link_counts_match_all_pairs_reference(
    table, spread_out, block_grams
):
    texts = make_corpus()
    links = plain.similar_rows(texts)
    clusters = plain.components(range(len(texts)), links)
    expected = [
        (doc_id, min(cluster), len(cluster), sum(doc_id in pair for pair in links))
        for doc_id, cluster in clusters.items()
    ]
    docs = table(DOCS_SCHEMA, list(enumerate(texts)))
    config = SimilarityConfig(block_grams=block_grams)
    assert_rows_equal(cluster_near_duplicates(docs, config), expected)
    canonical_ids = {(min(cluster),) for cluster in clusters.values()}
    assert_rows_equal(
        drop_near_duplicates(docs, config).select("doc_id"), canonical_ids
    )


@pytest.fixture
def stored_rows(monkeypatch) -> dict[str, int]:
    """Record the row count of each intermediate table the join materializes."""
    row_counts = {}
    original_materialize = join.materialize

    def spy_materialize(df, label):
        materialized_df = original_materialize(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(join, "materialize", spy_materialize)
    return row_counts


def test_large_near_duplicate_cluster_avoids_tiled_comparison(table, stored_rows):
    base = random_words(1, 300)
    docs = table(
        DOCS_SCHEMA, [(i, text(replace_random_words(base, 1, i))) for i in range(3000)]
    )
    clusters = cluster_near_duplicates(docs, SimilarityConfig(block_grams=20_000))
    assert_rows_equal(clusters, [(i, 0, 3000, 2999) for i in range(3000)])
    assert stored_rows["links"] == 3000


def test_prunes_candidates_that_only_share_a_template(table, stored_rows):
    template = random_words(0, 200)
    rows = [(i, text(template, random_words(i, 60))) for i in range(1, 2000)]
    rows.append((0, text(template, replace_random_words(random_words(7, 60), 2, 1))))
    clusters = cluster_near_duplicates(
        table(DOCS_SCHEMA, rows), SimilarityConfig(block_grams=20_000)
    )
    assert_rows_equal(clusters.filter("n_links > 0"), [(0, 0, 2, 1), (7, 0, 2, 1)])
    assert stored_rows["thinned"] < stored_rows["loads"] / 20


def test_similar_pairs_are_complete_and_unique(table):
    texts = make_corpus()
    config = SimilarityConfig(threshold=0.6, block_grams=8000)
    pairs, members = find_similar_pairs(
        table(DOCS_SCHEMA, list(enumerate(texts))), config
    )
    links = plain.similar_rows(texts, 0.6)
    duplicate_groups = plain.components(
        range(len(texts)), [pair for pair in links if links[pair] == 1]
    )
    assert_rows_equal(
        members, [(doc_id, min(group)) for doc_id, group in duplicate_groups.items()]
    )
    canonical_ids = set(map(min, duplicate_groups.values()))
    assert_rows_equal(
        pairs,
        [(*pair, links[pair]) for pair in links if canonical_ids.issuperset(pair)],
    )


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_column_name_collisions(table):
    first, second, third = (random_words(seed, 200) for seed in range(3))
    expected = [
        (4, text(first), "a"),
        (4, text(second), "b"),
        (None, text(third), "c"),
        (1, None, "d"),
    ]
    duplicates = [
        expected[0],
        (None, text(first), "e"),
        (9, text(replace_random_words(second, 1, 1)), "f"),
        (2, "", "g"),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            table(f"{DOCS_SCHEMA}, _key string", duplicates + expected)
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_tables_without_candidates(table, rows):
    assert_rows_equal(
        cluster_near_duplicates(table(DOCS_SCHEMA, rows)), [(1, 1, 1, 0)] * len(rows)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = SimilarityConfig(threshold).banding()
    assert (
        bands * rows_per_band <= 320
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.999999
    )


def test_recall_at_threshold_matches_target(table):
    rows = [
        (2 * i + truncated, text(random_words(i, 54 - 10 * truncated)))
        for i in range(1500)
        for truncated in (0, 1)
    ]
    pairs, _ = find_similar_pairs(
        table(DOCS_SCHEMA, rows), SimilarityConfig(target_recall=0.9)
    )
    assert 0.87 < pairs.count() / 1500 < 0.95


def test_rejects_infeasible_config():
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=0)
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()
