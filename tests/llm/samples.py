"""Synthetic documents for tests."""

from __future__ import annotations

import re
from random import Random

_SYLLABLES = "ka lo mi ne su ta ri ve do pa é ñu ßo".split()
_COMMON = "the of and to a in is it".split()

# Inputs every operator must handle: null, empty, whitespace, non-ASCII scripts, control
# characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "\n\nlead and trail\n",
    "Ünï çödé 漢字かな 🙂🙂 a b c\x85d\x1ce",
    "nul\x00inside <|endoftext|> and <b>tags</b> & more",
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(random: Random, n_words: int) -> str:
    """Generate synthetic multiline text with a few common words and many rare ones."""
    words = []
    for _ in range(n_words):
        rare_word = "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))
        word = random.choice(_COMMON) if random.random() < 0.3 else rare_word
        words.append(word + random.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(words).strip()


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in random.sample(range(len(words)), n_edits):
        words[index] = prose(random, 1)
    return " ".join(words)


def junk(random: Random, n_words: int) -> str:
    words = prose(random, n_words).split()
    return random.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            " ".join(f"{word}$$$" for word in words),
            " ".join(words[:3] * (n_words // 3)),
        ]
    )
