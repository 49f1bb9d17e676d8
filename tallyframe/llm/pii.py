"""Finding and redacting personal data, with SQL functions only and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words
nearby raise or lower their score. Searching a whole text is what costs, so one quick pass first
gathers the stretches that could hold a clue, and a kind is searched for only if its clue is there.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tallyframe.functions.columns import column
from tallyframe.llm.support.arrays import let
from tallyframe.llm.support.text import (
    substring_utf32,
    find_matches,
    encode_utf32,
    replace_spans,
    text_or_empty,
)

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Starts at a digit, at one of @:+_- or at AKIA or ASIA, and runs on through visible ASCII and
# through single spaces before a digit or a capital. It opens with one list of characters, since
# ranges and alternatives are slower to test at every position of a text.
CANDIDATE_PATTERN = r"[0123456789@:+_A-](?<!A(?![KS]IA))(?:[!-~]++| [0-9A-Z])*+"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    The leftmost non-overlapping matches of `pattern` that pass `is_valid` start at `score`.
    A match that fails is dropped; no shorter match is tried in its place.

    `clue` is a pattern for some part that every valid match has, and that has the form of a
    `CLUE_STRETCH`. Texts that lack it are not searched. Without a `clue`, all texts are.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] | None = None
    supported_by: Sequence[str] = ()
    doubted_by: Sequence[str] = ()
    clue: str | None = None


def passes_luhn(value: Column) -> Column:
    """Whether the value's digits end in the right Luhn check digit."""

    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(reverse(_extract_digits(value)), term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number of capitals, digits and spaces passes the ISO 7064 check."""

    def append(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), r"^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), append) == 1


def passes_routing_check(value: Column) -> Column:
    """Whether the digits of a US bank routing number, weighted 3, 7, 1, sum to full tens."""
    weights = lit([3, 7, 1])
    return _digit_sum(value, lambda digit, place: digit * weights[place % 3]) % 10 == 0


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, place: term(digit.cast("int"), place)
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(12, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_ipv4(value: Column) -> Column:
    octet = r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return forall(split(value, r"\."), lambda part: part.rlike(octet))


def _is_ipv6(value: Column) -> Column:
    groups = regexp_count(value, lit("[^:]+"))
    gaps = regexp_count(value, lit("::"))
    return ((gaps == 0) & (groups == 8)) | (
        (gaps == 1) & (groups < 8) & value.rlike("[0-9]")
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _looks_random(value: Column) -> Column:
    return regexp_count(value, lit("[0-9][A-Za-z]")) >= 2


# Repeats are possessive, and matches start only where a run does (or, by \G, where the last match
# ended). That finds the same spans as the plain patterns, but in linear time and without
# overflowing the stack on a very long run of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supported_by=("email", "e-mail", "mailto", "contact"),
        doubted_by=("placeholder", "dummy"),
        clue=r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        _is_ipv4,
        supported_by=("ip", "host", "client", "server"),
        doubted_by=("version", "release", "section"),
        clue=r"[0-9](?:\.[0-9]++){3}",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.75,
        _is_card,
        supported_by=("card", "visa", "mastercard", "kreditkarte", "carte", "tarjeta"),
        doubted_by=("isbn", "order", "tracking", "serial"),
        clue=r"[0-9](?:[ -]?[0-9]){11}",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _is_phone,
        supported_by=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        doubted_by=("latitude", "longitude", "sum"),
        clue=r"\+[0-9]",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.85,
        passes_mod_97,
        supported_by=("iban", "account", "bank", "konto", "compte", "cuenta"),
        clue=r"[0-9]{2}(?: ?[A-Z0-9]{4}){2}",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        0.7,
        _is_ipv6,
        supported_by=("ip", "ipv6", "host", "client", "server"),
        clue=r"::[0-9A-Fa-f]|(?::[0-9A-Fa-f]{1,4}+){7}",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        _is_ssn,
        supported_by=("ssn", "social security", "taxpayer"),
        clue=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        0.2,
        passes_routing_check,
        supported_by=("routing", "aba"),
        clue=r"(?<![0-9])[0-9]{9}(?![0-9])",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        supported_by=("phone", "tel", "call", "mobile", "fax"),
        clue=r"(?<![0-9])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    Recognizer(
        "access_key",
        r"\b(?:A[KS]IA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{20,}+)\b",
        0.9,
        clue=r"A[KS]IA|_[0-9A-Za-z]{36}|-[0-9A-Za-z-]{20}",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{32,}+",
        0.3,
        _looks_random,
        supported_by=("token", "secret", "key", "password", "bearer"),
        doubted_by=("commit", "checksum", "sha1", "sha256", "md5"),
        clue=r"[0-9][A-Za-z][\w+/-]*?[0-9][A-Za-z]",
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The `(start, end, kind, score)` spans of a text, by start and then in recognizer order."""

    def confirmed(rank: int, recognizer: Recognizer, stretches: Column) -> Column:
        matches = find_matches(text, lit(recognizer.pattern))
        if recognizer.clue:
            matches = when(stretches.rlike(recognizer.clue), matches).otherwise(array())
        if recognizer.is_valid:
            matches = F.filter(matches, lambda match: recognizer.is_valid(match.value))
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"),
                lit(rank).alias("rank"),
                match.end.alias("end"),
            ),
        )

    def all_confirmed(stretches: Column) -> Column:
        return concat(
            *(confirmed(*entry, stretches) for entry in enumerate(recognizers))
        )

    def scored(span: Column, whole: Column) -> Column:
        before = substring_utf32(
            whole, greatest(span.start - CONTEXT_CHARACTERS, lit(0)), span.start
        )
        context = concat_ws(
            " ", before, substring_utf32(whole, span.end, span.end + CONTEXT_CHARACTERS)
        )
        scores = [
            when(span.rank == rank, _score_match(recognizer, context))
            for rank, recognizer in enumerate(recognizers)
        ]
        kind = lit([recognizer.kind for recognizer in recognizers])[span.rank]
        return struct(
            span.start.alias("start"),
            span.end.alias("end"),
            kind.alias("kind"),
            coalesce(*scores).alias("score"),
        )

    def all_scored(spans: Column) -> Column:
        whole_text = encode_utf32(when(size(spans) > 0, text))
        return let(
            whole_text, lambda whole: transform(spans, lambda span: scored(span, whole))
        )

    clue_stretches = array_join(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), "\n"
    )
    candidates = sort_array(let(clue_stretches, all_confirmed))
    return F.filter(let(candidates, all_scored), lambda span: span.score >= min_score)


def find_pii(
    docs: DataFrame,
    text_column: str = "text",
    out: str = "pii",
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `out`: the `pii_spans` of each row, an empty list for a null or empty text.

    Spans of different kinds may overlap. At the default `min_score`, valid email addresses, IP
    addresses, cards and international phone numbers stay whatever their context; the kinds that
    start below it need a supporting word. Every row stands alone, so ids and repeats do not matter.

    Texts of any length are scanned whole, and an empty table gives an empty one. Other columns pass
    through, except those named like `out`.
    """
    return docs.withColumn(
        out, pii_spans(text_or_empty(text_column), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    text_column: str = "text",
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span by its kind, as in `[EMAIL]`. Other texts, also null ones, stay the same.

    Overlapping spans are replaced together, under the kind of the first.
    """
    spans = pii_spans(text_or_empty(text_column), recognizers, min_score)

    def tag(span: Column) -> Column:
        return concat(lit("["), upper(span.kind), lit("]"))

    redacted = let(spans, lambda found: replace_spans(column(text_column), found, tag))
    return docs.withColumn(text_column, redacted)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    cues = (recognizer.supported_by, CONTEXT_BOOST), (
        recognizer.doubted_by,
        -CONTEXT_PENALTY,
    )
    for words, change in cues:
        if words:
            pattern = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
            )
            score += when(context.rlike(pattern), change).otherwise(0.0)
    return greatest(lit(0.0), least(F.round(score, 4), lit(1.0)))
