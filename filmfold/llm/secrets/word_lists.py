"""Ranked word lists for estimating the cost of a dictionary attack."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

# Well-known passwords, and placeholders that documentation uses instead of real secrets.
COMMON_PASSWORDS = """
    password 123456 admin secret token test example changeme qwerty letmein welcome default
    your my the here key api pass passwd user root guest login null none true false string value
    placeholder redacted required optional hidden sample dummy todo insert replace foo bar baz
    iloveyou monkey dragon master shadow sunshine princess football baseball superman trustno1
    hunter2 abc123 starwars whatever
""".split()
WORD_END = "</w>"


def rank_words(*word_lists: Iterable[str]) -> dict[str, int]:
    """Map each word to its best 1-based rank in COMMON_PASSWORDS or the frequency-sorted lists."""
    ranks: dict[str, int] = {}
    for words in (COMMON_PASSWORDS, *word_lists):
        for rank, word in enumerate(map(str.lower, words), 1):
            ranks[word] = min(rank, ranks.get(word, rank))
    return ranks


def vocabulary_words(tokenizer_file: str) -> list[str]:
    """Return the BPE vocabulary's end-of-word tokens as words, in id order (most frequent first)."""
    vocabulary = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    word_end_tokens = (
        token
        for token in sorted(vocabulary, key=vocabulary.get)
        if token.endswith(WORD_END)
    )
    words = (token.removesuffix(WORD_END) for token in word_end_tokens)
    return [
        word for word in words if len(word) > 2 and word.isascii() and word.isalpha()
    ]
