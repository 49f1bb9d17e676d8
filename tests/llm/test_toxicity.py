import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tallyframe.operators.literals import inline_table
from tests.compare import assert_rows_equal, column_values, get_physical_plan
from tests.llm.samples import DOCS_SCHEMA, replace_random_words, random_words, text

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used as test data.
TOXIC_WORDS = ["grumbler", "Knävé", "dolt"]


def make_labelled_rows() -> tuple[list[tuple], list[tuple]]:
    docs, labels = [], []
    for i in range(400):
        insults = (
            [TOXIC_WORDS[i % 3], "you", TOXIC_WORDS[i // 3 % 3]] if i % 5 == 0 else []
        )
        docs.append(
            (
                i,
                text(
                    random_words(i, 40, 300),
                    insults,
                    ["you"],
                    random_words(-i - 1000, 40, 300),
                ),
            )
        )
        labels.append((i, int(bool(insults))))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_rows()
    return fit_toxicity(
        inline_table(spark, docs, DOCS_SCHEMA),
        inline_table(spark, labels, LABELS_SCHEMA),
    )


@settings(deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    candidates = [
        (a, b)
        for a, b in spans
        if all(sum(scores[a : k + 1]) > 0 and sum(scores[k:b]) > 0 for k in range(a, b))
    ]
    maximal_spans = [
        s
        for s in candidates
        if not any(t != s and t[0] <= s[0] and s[1] <= t[1] for t in candidates)
    ]
    expected = [(a, b, sum(scores[a:b])) for a, b in maximal_spans]
    assert maximal_segments(np.array(scores, float)) == expected


def test_finds_all_toxic_passages_in_long_text(table, model):
    toxic_passage = "DOLT, grumbler and knävé dolt"
    long_text = text(
        ["😀é"],
        [toxic_passage],
        random_words(1, 100_000, 300),
        [toxic_passage],
        random_words(2, 50, 300),
    )
    row = score_toxicity(table(DOCS_SCHEMA, [(1, long_text)]), model).first()
    assert row.score > 0.99
    assert [long_text[passage.start : passage.end] for passage in row.passages] == [
        toxic_passage,
        toxic_passage,
    ]
    assert all(
        passage.e_value < 0.01 and passage.log_odds > 0 for passage in row.passages
    )


def test_evidence_for_same_passage_decreases_with_text_length(table, model):
    rows = [(n, text(["dolt"], random_words(n, n, 300))) for n in (10, 1000, 100_000)]
    evidence = column_values(
        score_toxicity(table(DOCS_SCHEMA, rows), model).orderBy("doc_id"), "evidence"
    )
    assert evidence == sorted(set(evidence), reverse=True)


def test_handles_edge_case_rows_and_column_name_conflicts(table, model):
    rows = [
        (None, None, "a", 1),
        (1, "", "b", 2),
        (1, "", "b", 2),
        (2, "dolt dolt", "c", 3),
    ]
    docs_df = table("doc_id bigint, text string, score string, _verdict int", rows)
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "score",
        "_verdict",
        "evidence",
        "passages",
    ]
    assert [0 < score < 0.5 for score in column_values(scored_df, "score")] == [
        True
    ] * 3 + [False]
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_rows_equal(drop_toxic(docs_df, model), rows[:3])
    assert drop_toxic(docs_df.limit(0), model).collect() == []


def test_toxic_near_duplicates_do_not_bias_neutral_words(table):
    docs, labels = make_labelled_rows()
    rare_words = [f"rare{i}" for i in range(200)]
    docs += [
        (1000 + i, text(replace_random_words(rare_words, 1, i), ["dolt"]))
        for i in range(40)
    ]
    labels += [(1000 + i, 1) for i in range(40)] + [
        (None, 1),
        (3, None),
        (0, 0),
        (9999, 1),
    ]
    fitted_model = fit_toxicity(
        table(DOCS_SCHEMA, docs + [(None, "x"), (7, None)]),
        table(LABELS_SCHEMA, labels),
    )
    assert (
        score_toxicity(table(DOCS_SCHEMA, [(1, text(rare_words))]), fitted_model)
        .first()
        .score
        < 0.5
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, None)]])
def test_drops_no_rows_when_trained_without_toxic_examples(table, labels):
    docs_df = table(DOCS_SCHEMA, [(1, "dolt"), (2, None)])
    assert (
        drop_toxic(docs_df, fit_toxicity(docs_df, table(LABELS_SCHEMA, labels))).count()
        == 2
    )


def test_sample_and_vocabulary_are_bounded(table):
    docs, labels = make_labelled_rows()
    odds = fit_toxicity(
        table(DOCS_SCHEMA, docs),
        table(LABELS_SCHEMA, labels),
        max_examples=50,
        max_words=7,
    ).odds
    assert len(odds.words) == 7 and odds.toxic_total + odds.clean_total <= 50 * 84


def test_rare_and_unseen_words_back_off_to_stem_unless_known_non_toxic(table):
    docs, labels = make_labelled_rows()
    for i in range(1000, 1100):
        is_toxic = i % 5 > 0
        docs.append(
            (i, text(random_words(i, 9, 300), [f"snävel{i}" if is_toxic else "snävet"]))
        )
        labels.append((i, int(is_toxic)))
    fitted_model = fit_toxicity(table(DOCS_SCHEMA, docs), table(LABELS_SCHEMA, labels))
    word_forms = ["snävel1000", "SNÄVELLING", "snävet", "snäv"]
    test_df = table(
        DOCS_SCHEMA, [(i, text([word] * 30)) for i, word in enumerate(word_forms)]
    )
    passages = column_values(score_toxicity(test_df, fitted_model), "passages")
    assert list(map(len, passages)) == [1, 1, 0, 0]
