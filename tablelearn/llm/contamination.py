"""Finds short test items inside documents of any length by size-partitioned MinHash.

A short item is a tiny part of a long document, so their similarity says nothing.  Items are
therefore partitioned by size, and for each partition a document is read through overlapping
windows not much longer than its items; a window that holds an item is similar to it.  Equal
MinHash values propose pairs, which are confirmed by exact containment of the item's
five-word shingles in the whole document.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.key_filter import may_hold, summary
from tablelearn.llm.shingles import mixed, shingle_sets, shingles
from tablelearn.llm.text_udfs import let_workers_import, text_udf
from tablelearn.workspace import new_work_dir, read_table, write_and_read

#: Share of an item's shingles that a document must hold.
MIN_CONTAINMENT = 0.75
#: Hash functions; an item at the limit is missed by its window once in 4,000 times.
HASHES = 32
#: Shingles of the items in the first size partition, at most; each further one has twice as many.
FIRST_PARTITION = 16


@functools.cache
def _factors() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 62, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _hashed(values: np.ndarray, k: int) -> np.ndarray:
    return ((values * _factors()[k]) >> np.uint64(32)).astype(np.uint32)


def _keys(minima: np.ndarray, k: int, partition: int) -> np.ndarray:
    """One 64-bit key for a least value, its hash function and the size partition."""
    return mixed(minima.astype(np.uint64) + np.uint64((partition * HASHES + k) << 32))


def item_keys(texts: list[str]) -> pd.DataFrame:
    """Size partition and keys of each item; none for items without words."""
    partitions, keys = [], []
    for members in shingle_sets(texts):
        partition = max(0, int(np.ceil(np.log2(max(len(members), 1) / FIRST_PARTITION))))
        partitions.append(partition)
        keys.append(
            [_keys(_hashed(members, k).min(keepdims=True), k, partition).view(np.int64)[0] for k in range(HASHES)]
            if len(members) else []
        )
    return pd.DataFrame({"partition": partitions, "keys": keys})


def window_keys(texts: list[str], partitions: list[int], known: np.ndarray) -> pd.DataFrame:
    """Keys of each text's windows that the summary ``known`` does not rule out."""
    values, per_text = shingles(texts)
    owners, found = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    layouts = []
    for partition in partitions if len(values) else []:
        step = FIRST_PARTITION * 2**partition // 2
        blocks = -(-per_text // step)
        text = np.repeat(np.arange(len(texts)), blocks)
        place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        layouts.append((partition, np.repeat(np.cumsum(per_text) - per_text, blocks) + place * step, text))
    for k in range(HASHES):
        hashed = _hashed(values, k)
        for partition, starts, text in layouts:
            # A window is three blocks of half the largest item's length; the next one begins a block later.
            least = np.minimum.reduceat(hashed, starts)
            window = least.copy()
            for ahead in (1, 2):
                same = text[ahead:] == text[:-ahead]
                window[:-ahead] = np.where(same, np.minimum(window[:-ahead], least[ahead:]), window[:-ahead])
            keys = _keys(window, k, partition)
            hit = may_hold(known, keys)
            owners.append(text[hit])
            found.append(keys[hit])
    owner, key = np.concatenate(owners), np.concatenate(found).view(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(1, len(texts)))
    return pd.DataFrame({"keys": [np.unique(x) for x in np.split(key[order], cuts)]})


def _containment(items: pd.Series, texts: pd.Series) -> pd.Series:
    """Share of each item's distinct shingles that the text beside it holds."""
    out = []
    for item, text in zip(items, texts, strict=True):
        wanted, held = shingle_sets([item, text])
        out.append(np.isin(wanted, held).mean())
    return pd.Series(out, dtype=float)


def find_contained(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Returns doc_id, text_hash, item_id and containment for every item found in a document.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Null texts and texts
    without words contain nothing and are found nowhere.  An item of fewer than five words
    is only found in documents that consist of the same words.  Repeated rows count once;
    ``text_hash`` tells apart rows that share a doc_id.  Other columns are ignored.
    """
    work = new_work_dir(docs.sparkSession, "contamination")
    items = items.select("item_id", F.col("text").alias("item")).where("item is not null").distinct()
    index = items.select("item_id", text_udf(item_keys, "partition int, keys array<bigint>")("item").alias("k"))
    index = write_and_read(index.select("item_id", "k.partition", F.explode("k.keys").alias("key")), f"{work}/items")
    partitions = sorted(r.partition for r in index.select("partition").distinct().collect())

    shared = docs.sparkSession.sparkContext.broadcast(summary(index))

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("text is not null")
    windows = text_udf(lambda texts: window_keys(texts, partitions, shared.value), "keys array<bigint>")
    seen = docs.select("doc_id", "text_hash", windows("text")["keys"].alias("keys"))
    pairs = seen.select("doc_id", "text_hash", F.explode("keys").alias("key")).join(index, "key")
    pairs = write_and_read(pairs.select("doc_id", "text_hash", "item_id").distinct(), f"{work}/pairs")

    same = docs["doc_id"].eqNullSafe(pairs["doc_id"]) & (docs["text_hash"] == pairs["text_hash"])
    both = docs.join(pairs, same).select(pairs["doc_id"], pairs["text_hash"], "item_id", "text").join(items, "item_id")
    let_workers_import()
    share = F.pandas_udf(_containment, "double")("item", "text")
    return (
        both.select("doc_id", "text_hash", "item_id", share.alias("containment"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
        .distinct()
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in the documents, with the share of each that is there."""
    found = find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")
