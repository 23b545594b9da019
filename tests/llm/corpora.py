"""Invented texts for the tests of corpus operators."""

from __future__ import annotations

import random

SYLLABLES = {
    "en": ["th", "er", "ing", "on", "the", "and", "ly", "wh"],
    "de": ["sch", "ung", "ein", "ich", "ge", "der", "tz", "ü"],
    "fr": ["eau", "ou", "que", "é", "aire", "le", "ment", "ç"],
}


def word(rng: random.Random, lang: str = "en") -> str:
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def prose(rng: random.Random, words: int, lang: str = "en", per_line: int = 12) -> str:
    """Lines of made-up words."""
    made = [word(rng, lang) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + per_line]) for i in range(0, words, per_line))


def edited(rng: random.Random, text: str, share: float) -> str:
    """The text with some words replaced."""
    return " ".join("changed" + str(rng.random()) if rng.random() < share else w for w in text.split(" "))
