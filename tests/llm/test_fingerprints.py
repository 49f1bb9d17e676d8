import math
from collections import Counter
from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, lit

from tallyframe.llm.fingerprints import (
    SUBSETS,
    Fingerprinter,
    add_fingerprints,
    fit_lexicon,
    estimate_jaccard,
)
from tests.compare import column_values
from tests.llm.samples import DOCS_SCHEMA, random_words, text


def test_lexicon_idf_bounds_are_inclusive(table):
    token_lists = [random_words(i, 30, 200) for i in range(58)]
    docs = table("text string", [*map(text, token_lists), None, ""])
    doc_freqs = Counter(word for words in token_lists for word in set(words))
    lexicon = fit_lexicon(docs, min_idf=math.log(6), max_idf=math.log(12))
    assert len(lexicon) == sum(5 <= count <= 10 for count in doc_freqs.values())
    with pytest.raises(ValueError, match="lower max_idf"):
        fit_lexicon(docs, min_idf=0, max_terms=10)


def test_fingerprint_depends_on_set_of_lexicon_terms(spark, table):
    terms = [f"t{i}" for i in range(40)]
    fingerprint = Fingerprinter(
        spark, fit_lexicon(table("text string", [text(terms)]), min_idf=0)
    )
    equivalent_texts = [
        text(terms),
        text(terms[::-1], terms).upper(),
        ", ".join([*terms, "the", "typo"]),
    ]
    distinct_texts = [text(terms[1:]), "short text", "other words"]
    rows = (
        table("text string", equivalent_texts + distinct_texts)
        .select(fingerprint(col("text")))
        .collect()
    )
    full_hashes = [row[0][0] for row in rows]
    assert rows[0] == rows[1] == rows[2] and len(set(full_hashes)) == 4


@pytest.mark.parametrize("size", [60, 3000])
def test_jaccard_estimate_is_accurate_for_short_and_long_texts(spark, table, size):
    def make_text(pair_id: int, start: int) -> str:
        return text([f"p{pair_id}t{i}" for i in range(start, start + size)])

    offsets = {1.0: 0, 0.8: size // 9, 0.5: size // 3, 0.0: size}
    rows = [
        (j, make_text(i, 0), make_text(i, offset))
        for j, offset in offsets.items()
        for i in range(40)
    ]
    pairs = table("jaccard double, text string, other string", rows)
    lexicon = fit_lexicon(
        pairs.select(concat_ws(" ", "text", "other").alias("text")), min_idf=0
    )
    fingerprint = Fingerprinter(spark, lexicon)
    similarity = estimate_jaccard(fingerprint(col("text")), fingerprint(col("other")))
    for jaccard, estimates in (
        pairs.groupBy("jaccard").agg(collect_list(similarity)).collect()
    ):
        assert mean(estimates) == pytest.approx(jaccard, abs=0.1)
        assert pstdev(estimates) < 0.15


def test_text_with_only_low_idf_terms_is_similar_to_edited_copy(table):
    common_words = [f"common{i}" for i in range(200)]
    rows = [
        (i, text(random_words(i, 50) if i >= 30 else common_words)) for i in range(90)
    ]
    rows.append((-1, text(common_words[:170], random_words(-1, 30))))
    similarity = estimate_jaccard(F.min("fingerprint"), F.max("fingerprint"))
    assert (
        0.4
        < add_fingerprints(table(DOCS_SCHEMA, rows))
        .filter("doc_id <= 0")
        .agg(similarity)
        .first()[0]
        < 1
    )


def test_edge_case_rows_and_column_name_collisions(table):
    long_doc_words = random_words(1, 200_000, 50)
    rows = [
        (None, None),
        (1, ""),
        (1, "?!"),
        (2, text(long_doc_words)),
        (2, text(long_doc_words, ["last"])),
    ]
    docs = table(DOCS_SCHEMA, rows).withColumn("fingerprint", lit("old"))
    fingerprints = column_values(add_fingerprints(docs), "fingerprint")
    assert (
        fingerprints[:3] == [[0] * SUBSETS] * 3 and fingerprints[3] != fingerprints[4]
    )
    assert add_fingerprints(docs.limit(0)).collect() == []
