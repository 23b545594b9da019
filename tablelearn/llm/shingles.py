"""Sets of hashed word shingles, and MinHash sketches of them, in NumPy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A shingle is a
window of consecutive words; a text with fewer words has its whole sequence as only shingle.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

#: Words of a shingle.
SHINGLE_WORDS = 5

_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values whose every bit depends on all bits of ``x``; equal only for equal input."""
    for factor in _MIX:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


def hashed_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, text after text, and the number of words of each text."""
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    codes = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    inside = ~_BLANKS[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    per_text = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in raw])), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), per_text
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    letters = codes[inside].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(letters * powers[place], first)), per_text


def shingles(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every shingle in order, and the number of shingles of each text."""
    words, per_text = hashed_words(texts)
    if not len(words):
        return words, per_text
    n = len(words)
    left = np.repeat(np.cumsum(per_text), per_text) - np.arange(n)
    out = words.copy()
    for i in range(1, SHINGLE_WORDS):
        following = np.append(words[i:], np.zeros(min(i, n), np.uint64))
        out = mixed(out * _STEP + np.where(left > i, following, np.uint64(i)))
    begins = left == np.repeat(per_text, per_text)
    keep = (left >= SHINGLE_WORDS) | begins
    text = np.repeat(np.arange(len(per_text)), per_text)
    return out[keep], np.bincount(text[keep], minlength=len(per_text))


def shingle_sets(texts: Sequence[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    values, per_text = shingles(texts)
    return [np.unique(part) for part in np.split(values, np.cumsum(per_text)[:-1])]


@functools.cache
def _detours(bins: int) -> np.ndarray:
    """For every bin an order of all bins, in which an empty one looks for a value to borrow."""
    rng = np.random.default_rng(1)
    return rng.permuted(np.tile(np.arange(bins), (bins, 1)), axis=1).T


def one_permutation_sketches(sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation MinHash of sorted sets: a row of ``bins`` values each.

    The hash range is cut into bins, each of which keeps its least member.  An empty bin
    borrows from the first filled bin of its own random order (optimal densification), so
    bins of two sets agree with a probability that is their similarity.  Empty sets get zeros.
    """
    out = np.zeros((len(sets), bins), np.uint64)
    filled = np.zeros((len(sets), bins), bool)
    width = np.uint64((1 << 64) // bins)
    for row, members in enumerate(sets):
        places = np.minimum(members // width, np.uint64(bins - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        out[row, places[first]], filled[row, places[first]] = members[first], True
    done = filled | ~filled.any(axis=1, keepdims=True)
    for order in _detours(bins):
        if done.all():
            break
        take = ~done & filled[:, order]
        out = np.where(take, out[:, order], out)
        done |= take
    return out
