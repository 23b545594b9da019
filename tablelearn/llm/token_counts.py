"""Token counts of every prefix of a text, for a byte-level vocabulary learned by merging.

A dynamic program goes over a text once.  The last token of each prefix follows from the last
tokens of shorter ones, and the prefix has one token more than what stands before that token.
All counts are kept, so how many tokens the first characters have, and how much of a text fits
into a budget, are look-ups; nothing is encoded again.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from operator import sub
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.pieces import CACHED_WORDS, Coder, Vocabulary
from tablelearn.llm.text_udfs import arrow_text_udf, as_lists
from tablelearn.workspace import read_table

FILE = "byte_bpe_50k.json"
#: Documents with more tokens than this don't fit into a training window.
TOKEN_LIMIT = 1024
#: Units that a worker keeps at most, about 200 bytes each; longer ones are rare and not kept.
CACHED_UNITS = 600_000
_LONGEST_CACHED = 64

# The vocabulary splits texts into letters, digits or other characters, each with one blank before
# them, English endings after an apostrophe, and white space.  A unit is such a part with all white
# space before it: how a prefix is split only depends on its last unit.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER = r"[^\s\p{L}\p{N}]"
_UNIT = rf"\s*(?:(?<! )'(?:{'|'.join(_ENDINGS)})|\p{{L}}+|\p{{N}}+|{_OTHER}+)|\s+"


def _byte_names() -> str:
    """The character that stands for each byte: itself if it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class ByteVocabulary(NamedTuple):
    """Tokens whose characters stand for bytes, in the order of their merges."""

    pieces: Vocabulary
    special: tuple[str, ...]  #: strings that are one token each, whatever surrounds them


def read_vocabulary(path: str) -> ByteVocabulary:
    """Reads a tokenizer's JSON file on the driver."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
    pieces = (*_byte_names(), *merged)
    scores = (*[0.0] * 256, *(-float(i) for i in range(len(merged))))
    return ByteVocabulary(Vocabulary(pieces, scores, merged=True), tuple(t["content"] for t in content["added_tokens"]))


class PrefixCounter(dict):
    """Counts tokens; as a dictionary, how each character of a unit changes their number."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        super().__init__()
        self.coder = Coder(vocabulary.pieces)
        # Single bytes are tokens, but not results of a merge.
        self.coder.scores = {p: s for p, s in self.coder.scores.items() if len(p) > 1}
        self.names = dict(enumerate(_byte_names()))
        self.before, self.steps = "", ([0], [""], [0])
        self.blank_counts = functools.lru_cache(1000)(self._part_counts)
        self.special = vocabulary.special
        self.units = regex.compile(_UNIT)
        self.blanks = regex.compile(r"\s*")
        ends = "|".join(map(regex.escape, self.special))
        self.units_with_special = regex.compile(rf"\s*{_OTHER}*?(?:{ends})|{_UNIT}") if ends else self.units

    def __missing__(self, unit: str) -> bytes:
        # Most units are a word with a blank before it, which no split runs through.
        plain = unit.isalpha() or (unit[0] == " " and unit[1:].isalpha())
        counts = self._part_counts(unit) if plain else self._unit_counts(unit)
        found = array("h", map(sub, counts, [0, *counts])).tobytes()
        if len(unit) <= _LONGEST_CACHED:
            self[unit] = found
        return found

    def _part_counts(self, part: str) -> list[int]:
        """Tokens of every prefix of a part that no split runs through.

        For every place in the part, the lists hold the automaton's state, the last token and the
        count.  They go on from what the part shares with the one before it.
        """
        following, follow = self.coder.automaton.following, self.coder.automaton.follow
        ending, apart = self.coder.automaton.ending, self.coder.apart
        if part.isascii() and part.isprintable():
            names = part.replace(" ", self.names[32])
        else:
            names = part.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.names)
        same = 0
        for a, b in zip(names, self.before, strict=False):
            if a != b:
                break
            same += 1
        self.before, states, last, counts = names, *self.steps
        del states[same + 1 :], last[same + 1 :], counts[same + 1 :]
        state = states[same]
        for end, name in enumerate(names[same:], same + 1):
            state = following[state].get(name) or follow(state, name)
            for piece in ending[state]:  # only one of them can come last
                before = last[end - len(piece)]
                if not before or apart(before, piece):
                    break
            states.append(state)
            last.append(piece)
            counts.append(counts[end - len(piece)] + 1)
        if len(names) == len(part):
            return counts[1:]
        return [counts[i] for i in np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in part])]

    def _unit_counts(self, unit: str) -> list[int]:
        """Tokens of every prefix of a unit."""
        for token in self.special:
            if unit.endswith(token):
                # Until it is complete, a special string is ordinary text.
                cut = len(unit) - len(token)
                counts = self.counts(unit[:-1]).tolist()
                return [*counts, (counts[cut - 1] if cut else 0) + 1]
        cut = self.blanks.match(unit).end()
        ending = unit[cut : cut + 1] == "'" and unit[cut + 1 :] in _ENDINGS
        if not ending and (cut in (0, len(unit)) or (cut == 1 and unit[0] == " ")):
            return self._part_counts(unit)
        counts = self.blank_counts(unit[:cut])
        # A blank before the rest belongs to it; other white space stands alone.
        joined = int(unit[cut - 1 : cut] == " ")
        before = counts[cut - 2] if cut > 1 else 0
        if cut and not joined:
            before += self.blank_counts(unit[cut - 1 : cut])[-1]
        rest = self._part_counts(unit[cut - joined :])[joined:]
        if ending:
            rest[:-1] = range(1, len(rest))  # an ending is only one when complete
        return [*counts, *(before + n for n in rest)]

    def _units(self, text: str) -> list[str]:
        return (self.units_with_special if any(s in text for s in self.special) else self.units).findall(text)

    def counts(self, text: str) -> np.ndarray:
        """Tokens of every prefix of a text, by its number of characters less one."""
        return self._summed(self._units(text))

    def _summed(self, units: list[str]) -> np.ndarray:
        return np.cumsum(np.frombuffer(b"".join(map(self.__getitem__, units)), np.int16), dtype=np.int32)

    def all_counts(self, texts: list[str]) -> list[np.ndarray]:
        """``counts`` of several texts.  New units are sorted, so that each shares much with the one before."""
        split = [self._units(t) for t in texts]
        for unit in sorted(set().union(*split).difference(self)):
            if len(unit) <= _LONGEST_CACHED:
                self[unit]
        return [*map(self._summed, split)]

    def trim(self) -> None:
        """Forgets units and pairs of tokens when there are many."""
        if len(self) > CACHED_UNITS:
            self.clear()
        if self.coder.apart.cache_info().currsize > CACHED_WORDS:
            self.coder.apart.cache_clear()


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: ByteVocabulary) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def prefix_counts(spark: SparkSession, vocabulary: ByteVocabulary, text: str) -> Column:
    """Tokens of every prefix of a text column: entry i is for its first i + 1 characters.

    Counts are those of the prefix encoded alone.  A null text has none, like an empty one.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def convert(texts: list[str]) -> pa.Array:
        counter = _counter(shared.value)
        counter.trim()
        return as_lists(counter.all_counts(texts))

    return arrow_text_udf(convert, "array<int>")(text)


def total_tokens(counts: str) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(F.col(counts), F.size(counts) - 1), F.lit(0)).cast("long")


def fitting_chars(counts: str, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(F.col(counts), lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def truncated(docs: DataFrame, vocabulary: ByteVocabulary, budget: int) -> DataFrame:
    """Cuts each text to its longest prefix of at most ``budget`` tokens; other columns stay."""
    counts = prefix_counts(docs.sparkSession, vocabulary, "text")
    counted = docs.select(F.struct("*").alias("doc"), counts.alias("counts"))
    cut = F.substring("doc.text", F.lit(1), fitting_chars("counts", budget))
    return counted.select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")


def count_tokens(docs: DataFrame, vocabulary: ByteVocabulary, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Returns doc_id, n_bytes, n_tokens and over_limit for every document.

    Null texts count as empty ones, with 0 bytes and tokens.  Long texts are read whole.
    Repeated rows stay repeated; columns other than doc_id and text are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        prefix_counts(docs.sparkSession, vocabulary, "text").alias("counts"),
    )
    counted = counted.select("doc_id", "n_bytes", total_tokens("counts").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The tokens of every document.  ``folder`` holds the vocabulary and defaults to TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
