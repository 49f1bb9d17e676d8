"""Synthetic text generators for tests."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases for byte, UTF-16 and whitespace handling.
EDGE_CASE_WORDS = [
    "é",
    "É",
    "😀",
    "a\xa0b",
    "x\x00y",
    "\ufeffz",
    "İ",
    "a" * 8,
    "a" * 9,
    "\u2028",
]


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words. Outputs for different seeds share almost no bigrams."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def text(*parts: list[str]) -> str:
    """Join the words of all parts with spaces."""
    return " ".join(word for part in parts for word in part)


def replace_random_words(
    words: list[str], num_replacements: int, seed: int
) -> list[str]:
    """Return a copy of the list with randomly chosen words replaced by new ones."""
    positions = set(random.Random(seed).sample(range(len(words)), num_replacements))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def random_texts(
    fragments: list[str], count: int, fragment_limit: int, seed: int = 1
) -> list[str]:
    """Generate texts by concatenating randomly sampled fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]
