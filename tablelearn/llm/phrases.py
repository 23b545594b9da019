"""Finds word sequences that occur together far more often than their parts suggest.

Frequent phrases are mined by partition.  The corpus is cut into shards.  A phrase that is
frequent in the whole corpus must reach its proportional share of that support in one shard
at least, so each shard is mined completely at its share, and the phrases found anywhere are
the candidates.  A second pass counts all candidates exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.key_filter import may_hold, summary
from tablelearn.llm.shingles import mixed
from tablelearn.llm.text_udfs import let_workers_import
from tablelearn.workspace import new_work_dir, read_table, write_and_read

#: Occurrences that make a phrase frequent, words of the longest one, and phrases listed per language.
SUPPORT, LONGEST, LISTED = 100, 5, 2000
#: Shards of small corpora; more of them lower the support within each and bring more candidates.
SHARDS = 16
#: Text of a shard in a large corpus.  A task that has more mines several shards, one after the other.
SHARD_BYTES, SHARD_WORDS = 64_000_000, 16_000_000
#: Language of texts that have none.
UNKNOWN = "und"

_SHORT = 2  # words of the phrases that are mined first
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_END = bytes.maketrans(_ENDS, b"." * len(_ENDS))
_PART_BYTES = 8_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Lexicon(dict):
    """Numbers words in the order in which they come; the end of a piece is 0."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Shard(NamedTuple):
    words: list[bytes]  #: by number
    texts: dict[str, np.ndarray]  #: per language, the numbers of all words, with 0 after each piece
    sizes: dict[str, int]  #: per language, bytes of text


def _parts(raw: bytes) -> Iterator[bytes]:
    """A text with one sign for all ends of pieces, in parts of whole pieces."""
    raw = raw.lower().translate(_TO_END)
    start = 0
    while start < len(raw):
        end = raw.find(b".", start + _PART_BYTES) + 1 or len(raw)
        yield raw[start:end]
        start = end


def _shard(lexicon: Lexicon, parts: list[tuple[str, np.ndarray, int]]) -> Shard:
    texts, sizes = defaultdict(list), Counter()
    for lang, words, size in parts:
        texts[lang].append(words)
        sizes[lang] += size
    return Shard([*lexicon], {lang: np.concatenate(own) for lang, own in texts.items()}, sizes)


def _renumbered(lexicon: Lexicon, parts: list[tuple[str, np.ndarray, int]]) -> tuple[Lexicon, list]:
    """The parts with a lexicon of just their words."""
    names, own, table = [*lexicon], Lexicon(), np.zeros(len(lexicon), np.int32)
    for number in np.unique(np.concatenate([words for _, words, _ in parts])) if parts else ():
        table[number] = own[names[number]]
    return own, [(lang, table[words], size) for lang, words, size in parts]


def shards(batches: Iterable[pa.RecordBatch], most_words: int) -> Iterator[Shard]:
    """Reads the columns lang and text (as bytes) into shards of about ``most_words`` words at most.

    Of more text, half is passed on and half waits for what follows, so that no small rest is
    left: in a small shard, every rare phrase reaches its share.
    """
    lexicon, parts, held = Lexicon(), [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            for part in _parts(text.as_py()):
                split = [*part.replace(b".", b" . ").split(), b"."]
                parts.append((lang, np.fromiter(map(lexicon.__getitem__, split), np.int32, len(split)), len(part)))
                held += len(split)
                if held >= most_words:
                    ends = np.cumsum([len(words) for _, words, _ in parts])
                    half = int(np.searchsorted(ends, held / 2)) + 1
                    yield _shard(lexicon, parts[:half])
                    held -= int(ends[half - 1])
                    lexicon, parts = _renumbered(lexicon, parts[half:])
    if parts:
        last = _shard(lexicon, parts)
        del lexicon, parts  # the shard has what is needed of them
        yield last


def count_phrases(
    words: np.ndarray, longest: int, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1 on: the length, one place and the number of occurrences of each phrase.

    ``keep`` gets the same three and says which phrases count.  A longer phrase is only looked
    at if both parts that lack one word at an end were kept.
    """
    # Words are numbered already, so that they need no sorting.
    counts = np.bincount(words)
    first = np.zeros(len(counts), np.int32)
    first[words[::-1]] = np.arange(len(words) - 1, -1, -1, np.int32)
    own = np.flatnonzero(counts[1:]) + 1
    kept = np.zeros(len(counts), bool)
    kept[own] = keep(1, first[own], counts[own])
    yield 1, first[kept], counts[kept]
    numbers = np.append(words * kept[words], np.int32(0))
    for length in range(2, longest + 1):
        # Two kept phrases that overlap in all but one word make a longer one.
        places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0)).astype(np.int32)
        keys = numbers[places].astype(np.int64) << 32 | numbers[places + 1]
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        del order
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(first, append=len(keys))
        del keys
        kept = keep(length, places[first], counts)
        yield length, places[first[kept]], counts[kept]
        numbers = np.zeros(len(words) + 1, np.int32)
        numbers[places] = np.repeat((np.cumsum(kept) * kept).astype(np.int32), counts)


def _phrase_keys(hashes: np.ndarray, words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the phrases of ``length`` words that begin at ``places``."""
    out = np.full(len(places), length, np.uint64)
    for i in range(length):
        out = mixed(out * _STEP + hashes[words[places + i]])
    return out


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in words), np.uint64)


def _local_candidates(
    shard: Shard, totals: dict[str, int], support: int, lengths: range, known: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Keys and counts of the phrases of some lengths that reach the shard's share of the support.

    ``known`` sums up the candidates among shorter phrases, if there are any.  ``missed`` is how
    often a phrase can occur in the shard without being reported.  A row without a key stands for
    the shard.
    """
    hashes = _word_hashes(shard.words)
    for lang, words in shard.texts.items():
        least = -(-support * shard.sizes[lang] // totals[lang])

        def keep(
            length: int, places: np.ndarray, counts: np.ndarray, words: np.ndarray = words, least: int = least
        ) -> np.ndarray:
            kept = counts >= least
            if length not in lengths:
                kept[kept] = may_hold(known, _phrase_keys(hashes, words, places[kept], length))
            return kept

        yield _rows(lang, key=pa.array([None], pa.int64()), n=[0], missed=[least - 1])
        for length, places, counts in count_phrases(words, lengths[-1], keep):
            if length in lengths:
                keys = _phrase_keys(hashes, words, places, length).view(np.int64)
                yield _rows(lang, key=keys, n=counts, missed=np.full(len(keys), least - 1))


def _candidate_counts(shard: Shard, known: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases that ``known`` doesn't rule out; the empty phrase stands for all words."""
    hashes = _word_hashes(shard.words)
    for lang, words in shard.texts.items():

        def keep(length: int, places: np.ndarray, _counts: np.ndarray, words: np.ndarray = words) -> np.ndarray:
            return may_hold(known, _phrase_keys(hashes, words, places, length))

        yield _rows(lang, phrase=[b""], n=[np.count_nonzero(words)])
        for length, places, counts in count_phrases(words, longest, keep):
            columns = [map(shard.words.__getitem__, words[places + i].tolist()) for i in range(length)]
            yield _rows(lang, phrase=pa.array(map(b" ".join, zip(*columns, strict=True)), pa.binary()), n=counts)


def _rows(lang: str, **columns: object) -> pa.RecordBatch:
    arrays = {name: pa.array(values) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(arrays["n"]), pa.string()), **arrays})


def _candidates(mined: DataFrame, support: int) -> DataFrame:
    """Keys of the phrases that can reach the support, given what each shard may have missed."""
    missed = mined.where("key is null").groupBy("lang").agg(F.sum("missed").alias("anywhere"))
    surplus = mined.where("key is not null").groupBy("lang", "key").agg(F.sum(F.col("n") - F.col("missed")).alias("surplus"))
    return surplus.join(missed, "lang").where(F.col("surplus") + F.col("anywhere") >= support).select("key")


def frequent_phrases(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Returns lang, phrase and n for every phrase of 1 to ``longest`` words found ``support`` times.

    ``docs`` has lang and text.  Occurrences lie within pieces of text between ``.,;:!?`` and line
    ends, overlap, and are counted for each language apart; a null language counts as ``und``.
    Words are joined by a blank, with only A-Z lower-cased.  The empty phrase counts all words of
    a language.  ``shard_words`` bounds the memory of a task, not the result.  Null and empty texts have no phrases; repeated rows count each time.
    """
    spark = docs.sparkSession
    let_workers_import()
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    # One number for each language.
    totals = dict(texts.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect())
    # Tasks take several small files each: the smaller a shard, the more rare phrases reach its share.
    texts = texts.coalesce(max(SHARDS, sum(totals.values()) // SHARD_BYTES))

    def mine(lengths: range, shorter: Broadcast | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shorter and shorter.value
            for shard in shards(batches, shard_words):
                yield from _local_candidates(shard, totals, support, lengths, known)

        mined = texts.mapInArrow(run, "lang string, key long, n long, missed long")
        return _candidates(write_and_read(mined, f"{work}/mined_{lengths[0]}"), support)

    # Most rare phrases are long.  They are mined once it is known which pairs of words can be frequent.
    work = new_work_dir(spark, "phrases")
    candidates = write_and_read(mine(range(1, min(longest, _SHORT) + 1), None), f"{work}/short")
    shared = spark.sparkContext.broadcast(summary(candidates))
    if longest > _SHORT:
        candidates = candidates.unionByName(mine(range(_SHORT + 1, longest + 1), shared))
        shared = spark.sparkContext.broadcast(summary(candidates))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            yield from _candidate_counts(shard, shared.value, longest)

    counted = texts.mapInArrow(count, "lang string, phrase binary, n long")
    counted = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= support) | (F.col("phrase") == ""))


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Leaves out phrases that occur only inside a longer one.

    Such a phrase also occurs as often as one that has just one word more, so the two parts of
    each phrase that lack a word at an end need a look.
    """
    shorter = F.size("words") - 1
    parts = F.array(F.slice("words", F.lit(1), shorter), F.slice("words", F.lit(2), shorter))
    inner = phrases.where(shorter > 1).select("lang", F.explode(parts).alias("part"), "a")
    inner = inner.select("lang", F.array_join("part", " ").alias("phrase"), "a")
    return phrases.join(inner, ["lang", "phrase", "a"], "left_anti")


def collocations(frequent: DataFrame, listed: int = LISTED) -> DataFrame:
    """Ranks the frequent phrases of two or more words by how much more often they occur than their parts.

    ``frequent`` is what ``frequent_phrases`` returns.  A phrase found ``a`` times among ``n`` words
    is cut in two at every place; with parts found ``l`` and ``r`` times, the cut scores
    ``1000 * a * n / (l * r)``, rounded down.  The lowest cut counts.  Phrases that occur only
    inside a longer one are left out.  Returns lang, rank, phrase, a, l, r, n and score of the
    ``listed`` best phrases of each language.
    """
    totals = frequent.where("phrase = ''").select("lang", F.col("n").alias("total"))
    frequent = frequent.where("phrase != ''")
    phrases = frequent.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    phrases = _without_parts(phrases.where(F.size("words") > 1))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # The products can pass 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("l", "r", "total")}
    scored = cuts.join(totals, "lang").select(
        "lang", "phrase", "a", "total", "k", "l", "r",
        ((F.col("a") * 1000).cast("decimal(19,0)") * wide["total"]).alias("observed"), (wide["l"] * wide["r"]).alias("expected"),
    )
    lowest = F.min(F.struct(F.expr("observed div expected").alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", "total").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most telling phrases of each language in the documents."""
    found = frequent_phrases(read_table(spark, data_dir, "documents"))
    return collocations(write_and_read(found, f"{new_work_dir(spark, 'phrases')}/frequent"))
