import random

import pytest

from tallyframe.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_WORDS,
    DOCS_SCHEMA,
    random_texts,
    random_words,
    text,
)


@pytest.mark.parametrize("bucket_bytes, batch_rows", [(2**20, 10_000), (400, 3)])
def test_removed_spans_match_reference_implementation(
    table, configure, spread_out, bucket_bytes, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(1)
    texts = random_texts(
        [*(f"{word} " for word in EDGE_CASE_WORDS), "\t", "\r\n"], 120, 40
    )
    rows = [(rng.randrange(-50, 50), doc_text) for doc_text in texts]
    rows += [
        *rows[:4],
        (None, texts[5]),
        (99, texts[5]),
        (-(2**63), texts[6]),
        (3, None),
        (4, " "),
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, _keys int", [(*row, i) for i, row in enumerate(rows)]
    )
    result_rows = remove_repeated_passages(
        docs_df, window_words=3, bucket_bytes=bucket_bytes
    ).collect()

    assert len(result_rows) == len(rows)
    expected = plain.find_duplicate_word_positions(rows, 3)
    for row in result_rows:
        (doc_id, original_text), removed_positions = (
            rows[row["_keys"]],
            expected[row["_keys"]],
        )
        words = plain.split_on_whitespace(original_text)
        assert (row.doc_id, row.n_words, row.n_removed) == (
            doc_id,
            len(words),
            len(removed_positions),
        )
        assert plain.split_on_whitespace(row.text) == [
            w for i, w in enumerate(words) if i not in removed_positions
        ]
        assert {
            position for span in row.removed for position in range(*span)
        } == removed_positions
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
        assert removed_positions or row.text == original_text


def test_keeps_passage_in_first_document_and_preserves_whitespace_in_others(table):
    passage = text(random_words(1, 13))
    short_passage = text(random_words(1, 12))
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"A\n\n{passage} \tB  C"),
        (3, short_passage),
    ]
    result_df = remove_repeated_passages(table(DOCS_SCHEMA, rows)).select(
        "doc_id", "text"
    )
    assert_rows_equal(result_df, [rows[0], (2, "A\n\nB  C"), rows[2]])


def test_handles_long_and_repetitive_texts(table):
    passage = random_words(1, 60)
    rows = [
        (1, text(["a"] * 200_000, passage)),
        (2, text(random_words(2, 200_000), passage)),
    ]
    rows.append((3, text(["a"] * 100_000)))
    result_df = remove_repeated_passages(table(DOCS_SCHEMA, rows)).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(result_df, [(1, 0), (2, 60), (3, 100_000)])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "short")]])
def test_input_without_a_full_window_is_unchanged(table, rows):
    assert_rows_equal(
        remove_repeated_passages(table(DOCS_SCHEMA, rows)).select("doc_id", "text"),
        rows,
    )
