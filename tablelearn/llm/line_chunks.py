"""Removes passages of lines that were seen before anywhere in a corpus.

A rolling hash over the hashes of neighbouring lines chooses where chunks begin.  It depends on
the lines themselves, so a passage is cut alike wherever it stands, and of any three lines in a
row at least one chunk is looked up in the whole corpus.  Chunks that match side by side are
joined, and the line before and after them is compared as well, which makes the passage whole.
Its bytes are compared with those of the first occurrence before it is removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.key_filter import may_hold, may_match, summary
from tablelearn.llm.shingles import mixed
from tablelearn.llm.text_udfs import text_udf
from tablelearn.workspace import new_work_dir, read_table, write_and_read

#: Words from which a line counts as a chunk by itself.
LONG_LINE = 40
#: Words from which two neighbouring lines are a chunk whatever their hash, as they may be a passage.
LONG_PAIR = 25

CHUNK = "struct<start:int,lines:int,digest:binary,up:int,before:bigint,down:int,after:bigint>"
RUN = "array<struct<start:int,end:int>>"


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def chunks(text: str) -> list[tuple[int, int, bytes, int, int, int, int]]:
    """The chunks of a text: first line, number of lines, digest, and what surrounds them.

    That is how many lines lie up to the next line with words on each side, and their hash.
    A chunk is a long line or two neighbouring lines with words, with any blank lines between
    them.  Of these pairs only those count whose rolling hash is not above both neighbours', and
    long ones.  A single short line may well be common by chance.
    """
    lines = text.split("\n")
    filled = [i for i, x in enumerate(lines) if x and not x.isspace()]
    if not filled:
        return []
    words = [len(lines[i].split()) for i in filled]
    # Each line with the blank lines before it, hashed, is what a neighbouring chunk may grow by.
    hashes = np.frombuffer(b"".join(_digest(lines[i])[:8] for i in filled), np.uint64)
    gaps = np.diff(filled, append=filled[-1] + 1)
    rolling = mixed(mixed(hashes[:-1] + gaps[:-1].astype(np.uint64)) + hashes[1:])
    chosen = np.ones(len(rolling), bool)
    if len(rolling) > 1:
        least = rolling[1:] <= rolling[:-1]
        chosen = np.append(~least | (rolling[1:] == rolling[:-1]), False) | np.append(False, least)
    known = hashes.view(np.int64).tolist()

    def chunk(k: int, last: int) -> tuple[int, int, bytes, int, int, int, int]:
        start, end = filled[k], filled[last] + 1
        up, before = (start - filled[k - 1], known[k - 1]) if k else (0, 0)
        down, after = (filled[last + 1] + 1 - end, known[last + 1]) if last + 1 < len(filled) else (0, 0)
        return start, end - start, _digest("\n".join(lines[start:end])), up, before, down, after

    out = [chunk(k, k) for k, n in enumerate(words) if n >= LONG_LINE]
    return out + [chunk(k, k + 1) for k, c in enumerate(chosen) if c or words[k] + words[k + 1] >= LONG_PAIR]


def _keys(found: list[tuple]) -> np.ndarray:
    """The first half of each digest as a number."""
    return np.frombuffer(b"".join(c[2] for c in found), np.int64)[::2]


def _joined(starts: pd.Series, ends: pd.Series, limits: pd.Series) -> pd.Series:
    """Runs of lines that overlap or touch, joined; none longer than its limit, if there is one."""
    out = []
    for first, last, limit in zip(starts, ends, limits, strict=True):
        runs: list[list[int]] = []
        for start, end in sorted(zip(first.tolist(), last.tolist(), strict=True)):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        out.append([{"start": a, "end": b if pd.isna(limit) else min(b, a + int(limit))} for a, b in runs])
    return pd.Series(out, dtype=object)


def _longest_over(runs: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[int]:
    """For each run the length of the longest of the others that shares a line with it, or 0."""
    cover = np.zeros(max(end for _, end in [*runs, *others]), np.int64)
    for start, end in sorted(others, key=lambda r: r[1] - r[0]):
        cover[start:end] = end - start
    return [int(cover[start:end].max()) for start, end in runs]


def _refused(starts: pd.Series, ends: pd.Series, needed: pd.Series) -> pd.Series:
    """Of each text's runs to remove and runs that other removals need, those that have to give way.

    Where two share a line the longer one prevails, and the removal if both are equally long.
    """
    out = []
    for first, last, need in zip(starts, ends, needed, strict=True):
        runs = list(zip(first.tolist(), last.tolist(), need.tolist(), strict=True))
        cuts, sources = ([(a, b) for a, b, n in runs if n == kind] for kind in (False, True))
        lost = [(a, b, False) for (a, b), n in zip(cuts, _longest_over(cuts, sources), strict=True) if n > b - a]
        lost += [(a, b, True) for (a, b), n in zip(sources, _longest_over(sources, cuts), strict=True) if n >= b - a]
        out.append([{"start": a, "end": b, "needed": n} for a, b, n in lost])
    return pd.Series(out, dtype=object)


def _passages(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Each text's runs of lines with their text."""
    out = []
    for text, wanted in zip(texts, runs, strict=True):
        lines = text.split("\n")
        out.append([{**r, "passage": "\n".join(lines[r["start"] : r["end"]])} for r in wanted])
    return pd.Series(out, dtype=object)


def _without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """The texts without those runs of lines that equal their passage, and the number of lines removed.

    A text is null if no word is left.
    """
    out = []
    for text, found in zip(texts, runs, strict=True):
        removed = 0
        if found is not None:
            lines = text.split("\n")
            stays = np.ones(len(lines), bool)
            for r in found:
                if "\n".join(lines[r["start"] : r["end"]]) == r["passage"]:
                    stays[r["start"] : r["end"]] = False
            left = [x for x, keep in zip(lines, stays, strict=True) if keep]
            if len(left) < len(lines):
                text = "\n".join(left) if any(x.strip() for x in left) else None
                removed = len(lines) - (len(left) if text is not None else 0)
        out.append((text, removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def _repeated_runs(suspects: DataFrame) -> DataFrame:
    """Runs of lines that an earlier place holds too: row, start, end, and from_row, from_start, from_end."""
    around = F.struct("up", "before", "down", "after").alias("around")
    suspects = suspects.select("digest", F.struct("doc_id", "row", "start").alias("place"), "lines", around)
    firsts = suspects.groupBy("digest").agg(F.min(F.struct("place", "around")).alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("digest", "first")
    same_text = F.col("place.row") == F.col("first.place.row")
    shift = F.col("place.start") - F.col("first.place.start")
    # A line that is repeated at once makes chunks that overlap the first one, which stays.
    later = suspects.join(firsts.hint("merge"), "digest").where(~same_text | (shift >= F.col("lines")))

    def grown(lines: str, line: str) -> F.Column:
        equal = (F.col(f"around.{lines}") == F.col(f"first.around.{lines}")) & (F.col(f"around.{line}") == F.col(f"first.around.{line}"))
        return F.when(equal & ~same_text, F.col(f"around.{lines}")).otherwise(0)

    start = F.col("place.start")
    later = later.select(
        F.col("place.row").alias("row"), F.col("first.place.row").alias("from_row"), shift.alias("shift"),
        (start - grown("up", "before")).alias("start"), (start + F.col("lines") + grown("down", "after")).alias("end"),
    ).distinct()
    runs = later.groupBy("row", "from_row", "shift").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    limit = F.when(F.col("row") == F.col("from_row"), F.col("shift"))
    runs = runs.select("row", "from_row", "shift", F.explode(F.pandas_udf(_joined, RUN)("starts", "ends", limit)).alias("run"))
    return runs.select(
        "row", "run.start", "run.end", "from_row",
        (F.col("run.start") - F.col("shift")).alias("from_start"), (F.col("run.end") - F.col("shift")).alias("from_end"),
    )


def _without_conflicts(runs: DataFrame) -> DataFrame:
    """Leaves out removals so that none touches the lines that another one's passage remains in."""
    cuts = runs.select("row", "start", "end", F.lit(False).alias("needed"))
    sources = runs.select(F.col("from_row").alias("row"), F.col("from_start").alias("start"), F.col("from_end").alias("end"), F.lit(True).alias("needed"))
    texts = cuts.unionByName(sources).distinct().groupBy("row").agg(
        *(F.collect_list(c).alias(c) for c in ("start", "end", "needed")), F.count_distinct("needed").alias("kinds")
    )
    # Lists gathered in one aggregation keep the same order, as no value is null.
    lost = F.pandas_udf(_refused, "array<struct<start:int,end:int,needed:boolean>>")("start", "end", "needed")
    lost = texts.where("kinds = 2").select("row", F.inline(lost))
    runs = runs.join(lost.where("not needed").drop("needed"), ["row", "start", "end"], "left_anti")
    lost = lost.where("needed").select(F.col("row").alias("from_row"), F.col("start").alias("from_start"), F.col("end").alias("from_end"))
    return runs.join(lost, ["from_row", "from_start", "from_end"], "left_anti")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Returns ``docs`` with repeated passages taken out of ``text``, and a column lines_removed.

    Of equal passages that in the least doc_id, and there the first, stays.  Every removed passage
    remains whole in another place: where two removals would take each other's remaining copy,
    the shorter one is left out.  A text of which no word is left becomes null.  Null and empty
    texts stay as they are.  Rows that repeat a doc_id and its text are one document: they are
    treated alike.  Very long texts are searched whole.  An existing column lines_removed is
    replaced; all others are kept.
    """
    work = new_work_dir(docs.sparkSession, "line-chunks")
    row = F.xxhash64("doc_id", "text")

    def hashes(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"hashes": [_keys(chunks(t)) for t in texts]})

    counted = docs.select(F.explode(text_udf(hashes, "hashes array<bigint>")("text")["hashes"]).alias("key"))
    repeated = write_and_read(counted.groupBy("key").count().where("count > 1").select("key"), f"{work}/repeated")
    shared = docs.sparkSession.sparkContext.broadcast(summary(repeated))

    def cut(texts: list[str]) -> pd.DataFrame:
        out = []
        for found in map(chunks, texts):
            out.append([c for c, known in zip(found, may_hold(shared.value, _keys(found)), strict=True) if known])
        return pd.DataFrame({"chunks": out})

    # Only what may be repeated goes on from here.
    found = docs.select("doc_id", row.alias("row"), text_udf(cut, f"chunks array<{CHUNK}>")("text").alias("cut"))
    suspects = write_and_read(found.select("doc_id", "row", F.inline("cut.chunks")), f"{work}/suspects")
    found = write_and_read(_repeated_runs(suspects), f"{work}/found")
    agreed = write_and_read(_without_conflicts(found), f"{work}/agreed")

    # The first occurrences' text, to compare bytes.  Only texts that hold one take part in the join.
    place = ["from_row", "from_start", "from_end"]
    sources = agreed.select(*place).distinct().groupBy("from_row").agg(
        F.collect_list(F.struct(F.col("from_start").alias("start"), F.col("from_end").alias("end"))).alias("runs")
    )
    texts = docs.select(row.alias("from_row"), "text").where(may_match(agreed.select(F.col("from_row").alias("key")), F.col("from_row")))
    passages = F.pandas_udf(_passages, "array<struct<start:int,end:int,passage:string>>")("text", "runs")
    passages = texts.join(sources, "from_row").select("from_row", F.inline(passages)).toDF(*place, "passage")
    passages = passages.groupBy(*place).agg(F.min("passage").alias("passage"))
    runs = agreed.join(passages, place).groupBy("row").agg(F.collect_list(F.struct("start", "end", "passage")).alias("runs"))
    runs = write_and_read(runs, f"{work}/runs")

    # Only texts that may lose lines take part in the join.
    packed = docs.drop("lines_removed").select(F.struct("*").alias("doc"), row.alias("row"))
    maybe = may_match(runs.select(F.col("row").alias("key")), F.col("row"))
    shortened = F.pandas_udf(_without, "text string, removed int")("doc.text", "runs")
    cut_out = packed.where(maybe).join(runs.hint("merge"), "row", "left").select("doc", shortened.alias("new")).select(
        F.col("doc").withField("text", F.col("new.text")).alias("doc"), F.col("new.removed").alias("lines_removed")
    )
    whole = packed.where(~maybe).select("doc", F.lit(0).alias("lines_removed"))
    return whole.unionByName(cut_out).select("doc.*", "lines_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the lines removed."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))
