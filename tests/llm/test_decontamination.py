import pytest

from tallyframe.llm.decontamination import (
    build_benchmark_ngrams,
    decontaminate,
    find_contamination,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm import plain
from tests.llm.samples import DOCS_SCHEMA, random_texts, random_words, text

ITEMS_SCHEMA = "item_id bigint, text string"
TEXT_FRAGMENTS = ["a ", "A,", "b ", "b\n", "é ", "É-", "😀 ", "1"]


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_contamination_matches_reference(table, spread_out, broadcast_limit):
    items = [
        *enumerate(random_texts(TEXT_FRAGMENTS, 12, 9, seed=5)),
        (None, "b é b"),
        (20, None),
        (21, "?!"),
    ]
    items += items[:3]
    rows = [
        (i % 150 or None, body)
        for i, body in enumerate(random_texts(TEXT_FRAGMENTS, 200, 40))
    ]
    rows += [*rows[:5], (7, None)]
    ngrams = build_benchmark_ngrams(table(ITEMS_SCHEMA, items), window_words=4)
    result_df = find_contamination(
        table(DOCS_SCHEMA, rows), ngrams, broadcast_limit=broadcast_limit
    )
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == bool(
        broadcast_limit
    )
    assert "Python" not in get_physical_plan(result_df)
    assert_rows_equal(result_df.select("doc_id", "text"), rows)
    for row in result_df.collect():
        hit_positions, item_ids = plain.contamination(row.text, items, 4)
        assert {
            position for span in row.hit_spans for position in range(*span)
        } == hit_positions
        assert (row.n_words, row.n_hit) == (
            len(plain.tokenize_normalized(row.text)),
            len(hit_positions),
        )
        assert row["items"] == sorted(item_ids)


def test_hash_collision_is_not_a_match(table):
    ngrams = build_benchmark_ngrams(table(ITEMS_SCHEMA, [(1, "a b")])).replace(
        "a b", "c d", "phrase"
    )
    assert (
        find_contamination(table(DOCS_SCHEMA, [(1, "a b")]), ngrams).first().n_hit == 0
    )


def test_removes_contaminated_documents_or_spans(table):
    ngrams = build_benchmark_ngrams(table(ITEMS_SCHEMA, [(1, "What is é?")]))
    rows = [
        (1, "😀 Ask: WHAT  is é? Then what is é", 5),
        (1, "What is e?", 6),
        (None, None, 7),
    ]
    docs = table(f"{DOCS_SCHEMA}, _found int", rows)
    assert_rows_equal(decontaminate(docs, ngrams), rows[1:])
    assert_rows_equal(
        decontaminate(docs, ngrams, "spans"), [(1, "😀 Ask: ? Then ", 5), *rows[1:]]
    )
    with pytest.raises(ValueError, match="remove must be"):
        decontaminate(docs, ngrams, "words")


def test_detects_contamination_at_end_of_long_text(table):
    item_words = random_words(1, 12)
    ngrams = build_benchmark_ngrams(table(ITEMS_SCHEMA, [(1, text(item_words))]))
    row = find_contamination(
        table(DOCS_SCHEMA, [(1, text(random_words(2, 200_000), item_words))]), ngrams
    ).first()
    assert row.hit_spans == [(200_000, 200_012)]


def test_empty_tables(table):
    empty_ngrams = build_benchmark_ngrams(table(ITEMS_SCHEMA, []))
    assert_rows_equal(
        decontaminate(table(DOCS_SCHEMA, [(1, "a")]), empty_ngrams), [(1, "a")]
    )
    ngrams = build_benchmark_ngrams(table(ITEMS_SCHEMA, [(1, "a")]))
    assert find_contamination(table(DOCS_SCHEMA, []), ngrams).collect() == []
