"""Encodes texts into the pieces of a SentencePiece vocabulary, and back without loss.

An Aho-Corasick automaton over all pieces reads a text once.  At each character its output
links name every piece that ends there, and a Viterbi step relaxes the best encoding of the
text up to that place.  In vocabularies learned by merging, an encoding is only valid if no
merge would join two neighbouring pieces differently, so such steps are ruled out; what is
left equals applying the merges one by one.
"""

from __future__ import annotations

import functools
import os
import re
from collections import deque
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.text_udfs import arrow_text_udf, as_lists, let_workers_import
from tablelearn.workspace import read_table

FILE = "piece_bpe_32k.model"
#: Stands for a blank inside pieces.
BLANK = "▁"
#: Stands for a BLANK that the text itself holds, which only bytes can tell from a blank.
_WRITTEN_BLANK = "\udc81"
#: Encoded words, and pairs of neighbouring pieces, kept by a worker at most.
CACHED_WORDS = 150_000
_NEVER = float("-inf")
#: Score of a character that no piece holds.
_UNKNOWN = -1e6


class Vocabulary(NamedTuple):
    """Pieces by id; control pieces are None and byte pieces are bytes."""

    pieces: tuple[str | bytes | None, ...]
    scores: tuple[float, ...]
    merged: bool  #: learned by merging, not as a unigram model


def read_vocabulary(path: str, merged: bool = True) -> Vocabulary:
    """Reads a SentencePiece model file on the driver."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def piece(i: int) -> str | bytes | None:
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            return None
        return bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i)

    ids = range(model.get_piece_size())
    return Vocabulary(tuple(map(piece, ids)), tuple(map(model.get_score, ids)), merged)


class Automaton:
    """Aho-Corasick automaton: ``ending`` lists, for each state, the words that end there, longest first."""

    def __init__(self, words: set[str]) -> None:
        self.following: list[dict[str, int]] = [{}]
        self.ending: list[tuple[str, ...]] = [()]
        for word in words:
            state = 0
            for character in word:
                if character not in self.following[state]:
                    self.following[state][character] = len(self.following)
                    self.following.append({})
                    self.ending.append(())
                state = self.following[state][character]
            self.ending[state] = (word,)
        self.shorter = [0] * len(self.following)  # state of the longest proper suffix
        queue = deque(self.following[0].values())
        while queue:
            state = queue.popleft()
            self.ending[state] += self.ending[self.shorter[state]]
            for character, child in self.following[state].items():
                self.shorter[child] = self.follow(self.shorter[state], character)
                queue.append(child)

    def follow(self, state: int, character: str) -> int:
        """The state after one more character: of the longest suffix that begins a word."""
        child = self.following[state].get(character)
        while child is None and state:
            state = self.shorter[state]
            child = self.following[state].get(character)
        return child or 0


class Coder:
    """Encoder and decoder of one vocabulary, with the words encoded so far."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = vocabulary.pieces
        self.merged = vocabulary.merged
        self.scores = {p: s for p, s in zip(pieces, vocabulary.scores, strict=True) if isinstance(p, str)}
        self.raw = [p.replace(BLANK, " ").encode() if isinstance(p, str) else p or b"" for p in pieces]
        self.bytes = {p: i for i, p in enumerate(pieces) if isinstance(p, bytes)}
        self.ids = {p: np.int32(i).tobytes() for i, p in enumerate(pieces) if isinstance(p, str)}
        self.automaton = Automaton({*self.scores, *chain.from_iterable(self.scores)})
        # Texts are cut where no piece can reach across: before blanks that follow other characters.
        crossing = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.scores)
        self.units = re.compile(".+" if crossing else " *[^ ]+| +", re.DOTALL)
        self.cache: dict[str, bytes] = {}  # ids as 32-bit integers
        self.older: dict[str, bytes] = {}
        self.edges, self.apart = functools.cache(self._edges), functools.cache(self._apart)

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """First and last parts that the piece has while its characters are merged.

        Each comes with the score of the merge that absorbs it; merges go from high to low.
        """
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            options = [(self.scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            score, place = max(options)
            if score == _NEVER:
                break
            if place == 0:
                first.append((parts[0], score))
            if 2 - place == len(parts):
                last.append((parts[-1], score))
            parts[-place : 2 - place] = [parts[-place] + parts[1 - place]]
        return [*first, (parts[0], _NEVER)], [*last, (parts[-1], _NEVER)]

    def _apart(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before those inside the two pieces.

        Of equal merges the leftmost is first.
        """
        for a, absorbed in self.edges(left)[1]:
            for b, taken in self.edges(right)[0]:
                score = self.scores.get(a + b)
                if score is not None and score > absorbed and score >= taken:
                    return False
        return True

    def _encode_units(self, units: list[str]) -> None:
        """Encodes sorted units into the cache; each goes on from what it shares with the one before.

        For every place in a unit, the lists hold the automaton's state, the last piece of the
        best encoding up to there and its score.
        """
        extend, ids = self._extend_merged if self.merged else self._extend_by_score, self.ids
        states, last, totals, before = [0], [""], [0.0], ""
        for unit in units:
            same = 0
            for a, b in zip(before, unit, strict=False):
                if a != b:
                    break
                same += 1
            del states[same + 1 :], last[same + 1 :], totals[same + 1 :]
            extend(unit[same:].replace(BLANK, _WRITTEN_BLANK).replace(" ", BLANK), states, last, totals)
            found, i = [], len(unit)
            while i:
                piece = last[i]
                found.append(ids.get(piece) or self._byte_ids(piece))
                i -= len(piece)
            found.reverse()
            self.cache[unit] = b"".join(found)
            before = unit

    def _extend_merged(self, characters: str, states: list[int], last: list[str], totals: list[float]) -> None:
        """Adds the places after each of the characters to the lists; scores of encodings play no part.

        Only one piece can come last, so the first that fits is the best.  This loop takes most of the
        time of encoding, so it calls nothing that it can do itself.
        """
        following, shorter, ending, apart = self.automaton.following, self.automaton.shorter, self.automaton.ending, self.apart
        state, end = states[-1], len(last)
        for character in characters:
            child = following[state].get(character)
            while child is None and state:
                state = shorter[state]
                child = following[state].get(character)
            state = child or 0
            for piece in ending[state]:
                start = end - len(piece)
                if not start or apart(last[start], piece):
                    break
            else:
                piece = character  # a character that no piece holds stands alone
            states.append(state)
            last.append(piece)
            end += 1

    def _extend_by_score(self, characters: str, states: list[int], last: list[str], totals: list[float]) -> None:
        """Adds the places after each of the characters to the lists, by the best total of scores."""
        for end, character in enumerate(characters, len(last)):
            states.append(self.automaton.follow(states[-1], character))
            options = [(totals[end - len(p)] + self.scores.get(p, _UNKNOWN), p) for p in self.automaton.ending[states[-1]]]
            total, piece = max(options, default=(totals[-1] + _UNKNOWN, character))
            totals.append(total)
            last.append(piece)

    def _byte_ids(self, character: str) -> bytes:
        raw = BLANK if character == _WRITTEN_BLANK else character
        return np.array([self.bytes[bytes([b])] for b in raw.encode("utf-8", "surrogatepass")], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty one."""
        if len(self.cache) > CACHED_WORDS // 2:
            # Words that are met again come back from the older half; most others never return.
            self.cache, self.older = {}, self.cache
        if self.apart.cache_info().currsize > CACHED_WORDS:
            self.apart.cache_clear()
        units = [self.units.findall(" " + t) if t else [] for t in texts]
        new = {u for own in units for u in own if u not in self.cache}
        known = new & self.older.keys()
        self.cache.update((u, self.older[u]) for u in known)
        self._encode_units(sorted(new - known))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, own)), np.int32) for own in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` made the ids of."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def coder(vocabulary: Vocabulary) -> Coder:
    return Coder(vocabulary)


def encode_texts(spark: SparkSession, vocabulary: Vocabulary, text: str) -> Column:
    """Piece ids of a text column; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> pa.Array:
        return as_lists(coder(shared.value).encode(texts))

    return F.when(F.col(text).isNotNull(), arrow_text_udf(encode, "array<int>")(text))


def decode_ids(spark: SparkSession, vocabulary: Vocabulary, ids: str) -> Column:
    """The texts of a column of piece ids; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def decode(column: pd.Series) -> pd.Series:
        own = coder(shared.value)
        return pd.Series([None if x is None else own.decode(x) for x in column], dtype=object)

    let_workers_import()
    return F.pandas_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Returns doc_id, n_pieces, piece_ids and restored for every document.

    ``restored`` says whether decoding gives the text back.  All three are null for a null
    text; an empty text has no pieces.  Repeated rows stay repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> pa.Array:
        own = coder(shared.value)
        ids = own.encode(texts)
        restored = pa.array([own.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())
        return pa.StructArray.from_arrays([as_lists(ids), restored], ["ids", "restored"])

    # One function does both, so that a task needs one Python worker with one automaton.
    coded = arrow_text_udf(encode, "ids array<int>, restored boolean")("text")
    encoded = docs.select("doc_id", F.when(F.col("text").isNotNull(), coded).alias("coded"))
    return encoded.select(
        "doc_id", F.when(F.col("coded").isNotNull(), F.size("coded.ids")).alias("n_pieces"),
        F.col("coded.ids").alias("piece_ids"), F.col("coded.restored").alias("restored"),
    )


def document_pieces(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document in pieces.  ``folder`` holds the model file and defaults to TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE))
    return encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
