"""Test that every operator passes extra input columns through unchanged."""

import pytest
from pyspark.sql.functions import expr, lit, struct

from tallyframe.functions.columns import column
from tallyframe.llm.decontamination import (
    build_benchmark_ngrams,
    decontaminate,
    find_contamination,
)
from tallyframe.llm.fingerprints import add_fingerprints
from tallyframe.llm.jaccard.join import drop_near_duplicates
from tallyframe.llm.licenses.scan import scan_licenses
from tallyframe.llm.mixing import mix_sources
from tallyframe.llm.pii import find_pii, redact_pii
from tallyframe.llm.substring_dedup import remove_repeated_passages
from tallyframe.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallyframe.llm.url_filter import (
    drop_blocked,
    judge_captures,
    build_validity_intervals,
)
from tallyframe.llm.warc.derivatives import build_derivatives
from tests.llm.samples import random_words, text

WARC_RESPONSE = b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello"
# Column names the operators use internally, followed by edge-case names and types.
EXTRA_COLUMNS = {
    **dict.fromkeys(
        ["id", "KEY", "_key", "_id", "_keys", "_result", "_found", "_place"], "7"
    ),
    **dict.fromkeys(
        ["row", "node", "size", "_verdict", "_capture", "_grid", "others"], "8"
    ),
    "a.b": "1",
    "back`tick": "'x'",
    "two words": "array(1.5d)",
    "a_map": "map('k', 1)",
    "a_struct": "named_struct('text', 1)",
    "a_variant": "parse_json('[1]')",
    "nothing": "null",
}


def fit_model(docs):
    return fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))


def make_benchmark_windows(docs):
    return build_benchmark_ngrams(
        docs.filter("doc_id = 3").selectExpr("doc_id AS item_id", "text")
    )


def make_validity_intervals(docs):
    change_exprs = ("'l' list_name", "'block' verdict", "url pattern", "'add' action")
    return build_validity_intervals(
        docs.filter("doc_id = 3").selectExpr(*change_exprs, "fetched_at changed_at")
    )


OPERATORS = {
    "score_toxicity": lambda docs: score_toxicity(docs, fit_model(docs)),
    "drop_toxic": lambda docs: drop_toxic(docs, fit_model(docs)),
    "find_pii": find_pii,
    "redact_pii": redact_pii,
    "find_contamination": lambda docs: find_contamination(
        docs, make_benchmark_windows(docs)
    ),
    "cut_contamination": lambda docs: decontaminate(
        docs, make_benchmark_windows(docs), "spans"
    ),
    "judge_captures": lambda docs: judge_captures(
        docs, make_validity_intervals(docs), rows_per_task=1
    ),
    "drop_blocked": lambda docs: drop_blocked(docs, make_validity_intervals(docs)),
    "drop_near_duplicates": drop_near_duplicates,
    "scan_licenses": scan_licenses,
    "remove_repeated_passages": remove_repeated_passages,
    "build_derivatives": build_derivatives,
    "add_fingerprints": add_fingerprints,
    "mix_sources": lambda docs: mix_sources(docs, {"web": 1, None: 1}),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(table, operator):
    # The license notice and email address are synthetic.
    duplicate_text = text(random_words(1, 30), ["mit license", "someone@example.com"])
    rows = [
        (1, duplicate_text, "web"),
        (2, duplicate_text, None),
        (None, None, None),
        *[(3, "a b c", "web")] * 2,
    ]
    docs = table("doc_id bigint, text string, source string", rows).withColumns(
        {
            "url": expr("'https://example.com/' || doc_id"),
            "fetched_at": expr("timestamp_ntz'2020-01-01'"),
            "record": lit(WARC_RESPONSE),
        }
    )
    expected_df = operator(docs)
    wide_df = docs.select(
        "*", *(expr(value).alias(name) for name, value in EXTRA_COLUMNS.items())
    )
    extras_col = struct(*map(column, EXTRA_COLUMNS)).cast("string")
    actual_df = operator(wide_df).select(*expected_df.columns, extras_col)
    expected_extras = wide_df.select(extras_col).first()
    assert sorted(repr(tuple(row)) for row in actual_df.collect()) == sorted(
        repr((*row, *expected_extras)) for row in expected_df.collect()
    )
