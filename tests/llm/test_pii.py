"""All addresses, numbers and keys in these tests are synthetic."""

from dataclasses import replace

import pytest

from tallyframe.llm.pii import RECOGNIZERS, Recognizer, find_pii, redact_pii
from tallyframe.llm.queries import BASE_PII_KINDS
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm import plain
from tests.llm.samples import DOCS_SCHEMA, random_texts

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"aZ019..@@+- ()_%é😀\n",
    *(
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0001",
        CARD,
        "4111111111111112",
        "+49 30 123456",
        "00",
    ),
]
# Every format of every PII kind, including the shortest forms and those with the fewest digits.
PII_EXAMPLES = [
    *(
        "a@b.c",
        "-@-.-",
        "1.2.3.4",
        "0001.02.3.255",
        CARD,
        "0" * 12,
        "0-0 " * 6,
        "+123456789",
    ),
    *("+1 (202)  555.0143", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"),
    *(
        "NO9386011117947",
        "a::b:1",
        "a:b::1",
        "a:b:c:d:e:f:AAAA:b",
        "078-05-1120",
        "123456780",
    ),
    *(
        "(202)555 0143",
        "202.555.0143",
        "202 555-0143",
        "AKIA" + "Z" * 16,
        "ASIA" + "Z" * 16,
    ),
    *(
        "ghp_" + "z" * 36,
        "xoxb-" + "z" * 20,
        "z" * 28 + "1z1z",
        "1z" + "/_+-" * 7 + "1Z",
    ),
]


def collect_pii_spans(table, texts, **options):
    return [
        row.pii for row in find_pii(table("text string", texts), **options).collect()
    ]


def test_base_spans_match_reference_patterns(table):
    texts = [
        *random_texts(TEXT_FRAGMENTS, 4000, 14),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 19,
        "0" * 20,
        None,
    ]
    for text, spans in zip(texts, collect_pii_spans(table, texts)):
        base_spans = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in BASE_PII_KINDS
        ]
        assert base_spans == plain.find_base_pii(text), text


def test_extended_kinds_require_valid_checksum_or_context(table):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB82WEST12345698765432": ["iban"],
        "pay to GB83WEST12345698765432": [],
        "SSN: 078-05-1120": ["ssn"],
        "part 078-05-1120": [],
        "SSN: 666-05-1120": [],
        "routing number 123456780": ["routing_number"],
        "routing number 123456781": [],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
        "from 2001:db8::8a2e:370:7334": ["ipv6"],
        "at 12:30:45": [],
        "AKIA" + "EXAMPLE0" * 2: ["access_key"],
        f'api_key = "{"0a1b" * 10}"': ["secret"],
        f"commit {'0a1b' * 10}": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(table, cases)
    ] == [*cases.values()]


def test_prefilters_do_not_drop_spans(table):
    fragments = [*PII_EXAMPLES, *"aAZ01.@:+_-/(),é😀\n\x00", *" " * 20]
    texts = [*PII_EXAMPLES, *PII_EXAMPLES, *random_texts(fragments, 4000, 8), "", None]
    unfiltered_recognizers = [
        replace(recognizer, clue=None) for recognizer in RECOGNIZERS
    ]
    spans_per_text = collect_pii_spans(table, texts, min_score=0)
    assert spans_per_text == collect_pii_spans(
        table, texts, recognizers=unfiltered_recognizers, min_score=0
    )
    assert all(spans_per_text[: len(PII_EXAMPLES)]) and spans_per_text[-2:] == [[], []]
    assert {span.kind for spans in spans_per_text for span in spans} == {
        r.kind for r in RECOGNIZERS
    }


def test_recognizer_only_scans_texts_matching_its_prefilter(table):
    assert all(recognizer.clue for recognizer in RECOGNIZERS)
    # The prefilter (`clue`) is not part of the pattern, so the spans show which texts were scanned.
    recognizers = [Recognizer("word", "word", 1.0, clue="7")]
    spans_per_text = collect_pii_spans(
        table, ["word 7", "word 8", "word"], recognizers=recognizers
    )
    assert [len(spans) for spans in spans_per_text] == [1, 0, 0]


def test_context_adjusts_score_without_dropping_base_spans(table):
    texts = [
        "version 1.2.3.4",
        "1.2.3.4",
        "1.2.3.4 is the SERVER",
        f"server{' ' * 50}1.2.3.4",
    ]
    scores = [spans[0].score for spans in collect_pii_spans(table, texts)]
    assert scores == pytest.approx([0.5, 0.7, 1.0, 0.7])


def test_handles_long_repetitive_texts_and_many_spans(table):
    long_texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "a." * 100_000,
        "+1" * 100_000,
    ]
    spans_per_text = collect_pii_spans(table, [*long_texts, "😀 a@b.cc " * 20_000])
    assert [len(spans) for spans in spans_per_text] == [0, 0, 0, 1, 0, 20_000]
    assert spans_per_text[-1][-1].start == 9 * 19_999 + 2


def test_handles_long_texts_that_almost_match_a_prefilter(table):
    long_texts = [
        "@" + "a" * 300_000,
        "1" + "a" * 300_000,
        "1." + "1" * 300_000,
        "1 A" * 100_000,
    ]
    assert collect_pii_spans(table, long_texts) == [[]] * len(long_texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(table):
    rows = [
        (1, f"😀 a@b.cc, {CARD}.", "😀 [EMAIL], [CARD]."),
        (1, "é@x root@10.0.0.1", "é@x [EMAIL]"),
        (None, "nothing here", "nothing here"),
        (2, "", ""),
        (2, None, None),
    ]
    redacted_df = redact_pii(table(f"{DOCS_SCHEMA}, pii string", rows))
    assert_rows_equal(
        redacted_df, [(doc_id, expected, expected) for doc_id, _, expected in rows]
    )


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    docs_df = spark.range(0).selectExpr("string(id) AS text", "id AS pii")
    for result_df in (find_pii(docs_df), redact_pii(docs_df)):
        assert result_df.columns == ["text", "pii"] and result_df.collect() == []
        assert "Python" not in get_physical_plan(
            result_df
        ) and "Exchange" not in get_physical_plan(result_df)
