"""Texts as flat NumPy arrays: their words and hashed features of them.

Words are maximal runs of letters, lower-cased.  A batch of texts becomes one array of code
points, so that every step runs over all its characters at once.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)


class Words(NamedTuple):
    """The words of several texts, one after the other."""

    letters: np.ndarray  #: code points of all words, without what lies between them
    starts: np.ndarray  #: first letter of each word in ``letters``
    lengths: np.ndarray  #: letters of each word
    per_text: np.ndarray  #: number of words of each text


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def split_words(texts: Sequence[str]) -> Words:
    """The words of ``texts``, none of which may be null."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _is_letter()[codes]
    edges = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    lengths = ends - starts
    return Words(codes[is_letter], np.cumsum(lengths) - lengths, lengths, per_text)


def slots(hashes: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Places in a table of ``2**bits`` rows for 64-bit hashes of the feature ``salt``."""
    mixed = (hashes + np.uint64(salt) * _STEP) * _MIX
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * _MIX) >> np.uint64(64 - bits)).astype(np.int32)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each whole word."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(words.letters)) - np.repeat(words.starts, words.lengths)
    powers = np.cumprod(np.full(int(words.lengths.max()), _STEP))
    return np.add.reduceat(words.letters * powers[place], words.starts)


def affix_hashes(words: Words, longest: int, suffix: bool = False) -> list[np.ndarray]:
    """Hashes of the prefixes (or suffixes) of 1 to ``longest`` letters; short words end early."""
    out, current = [], np.zeros(len(words.starts), np.uint64)
    for i in range(longest):
        inside = i < words.lengths
        at = words.starts + (words.lengths - 1 - i if suffix else i)
        letter = words.letters[np.where(inside, at, words.starts)].astype(np.uint64)
        current = np.where(inside, (current + letter + np.uint64(1)) * _STEP, current)
        out.append(current)
    return out


def trigram_hashes(words: Words) -> np.ndarray:
    """A hash per letter of it and its neighbours; a word's end counts as a neighbour."""
    letters = words.letters.astype(np.uint64)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    if len(letters):
        before[words.starts] = 0
        after[words.starts + words.lengths - 1] = 0
    return (before * _STEP + letters) * _STEP + after
