"""Unoptimized pure-Python reference implementations of the operators."""

import re
import string
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def is_luhn_valid(digits: str) -> bool:
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def find_base_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each email, IP, card and phone number, sorted by start."""

    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(digits(v)) <= 19 and is_luhn_valid(digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[set[int], set]:
    """Return the contaminated word positions and the IDs of the matching benchmark items."""
    words = tokenize_normalized(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(len(tokenize_normalized(item_text)), width)
        item_ngrams = (
            set(ngrams(tokenize_normalized(item_text), size)) if size else set()
        )
        for start, ngram in enumerate(ngrams(words, size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, matched_ids - {None}


def find_duplicate_word_positions(rows: list[tuple], width: int) -> list[set[int]]:
    """Return, per row, the word positions in n-grams that also occur in a lower-ID document."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in ngrams(split_on_whitespace(text), width):
            first_doc_ids.setdefault(ngram, doc_id)
    return [
        {
            position
            for start, ngram in enumerate(ngrams(split_on_whitespace(text), width))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
            for position in range(start, start + width)
        }
        for doc_id, text in rows
    ]


def similar_rows(
    texts: list[str | None], threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    """Return the five-word-shingle Jaccard similarity of row pairs that meet the threshold."""
    token_lists = [split_on_whitespace((text or "").lower()) for text in texts]
    shingles = [set(ngrams(words, min(5, len(words)))) for words in token_lists]
    overlaps = {
        (i, j): len(shingles[i] & shingles[j])
        for i, j in combinations(range(len(shingles)), 2)
    }
    similarities = {
        (i, j): n / (len(shingles[i]) + len(shingles[j]) - n)
        for (i, j), n in overlaps.items()
    }
    return {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def allocate_budget(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, redistributing until no source exceeds its epoch cap."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weights.get(source, 0) for source in sizes if source not in capped
        )
        shares = {
            s: remaining * weights.get(s, 0) / (total_weight or 1)
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped
