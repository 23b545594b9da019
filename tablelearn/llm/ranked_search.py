"""Ranks all documents for each item of a query table in one pass over the documents.

The search runs in reverse: instead of indexing the documents, it shares an inverted index of
the items' terms with every task.  Each document's term counts go through that index once and
update a bounded heap per item; the heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.text_udfs import let_workers_import
from tablelearn.workspace import new_work_dir, read_table, write_and_read

#: Documents listed for each item.
LISTED = 10
#: Pairs of item and term in a shared index, about; more items are searched for in several passes.
INDEX_PAIRS = 2_000_000

_BLANKED = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_BLANK = bytes.maketrans(_BLANKED, b" " * len(_BLANKED))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8: ASCII letters and digits and all other characters beyond ASCII.

    Only A-Z is lower-cased.
    """
    return text.lower().translate(_TO_BLANK).split()


class Statistics(NamedTuple):
    documents: int  #: with at least one term
    terms: int  #: of all documents, with repeats
    holding: dict[bytes, int]  #: documents that hold each term of the index


class Index(NamedTuple):
    """For each term its weight and the items that hold it, as places in ``items``."""

    items: list[int]
    weights: dict[bytes, int]
    postings: dict[bytes, np.ndarray]


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("binary").alias("text")).where("text is not null")


def _item_terms(items: DataFrame) -> DataFrame:
    """One row for each item and distinct term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([[*set(terms(t.as_py()))] for t in batch["text"]], pa.list_(pa.binary()))
            owners = batch["item_id"].take(pa.compute.list_parent_indices(found))
            yield pa.RecordBatch.from_arrays([owners, found.flatten()], ["item_id", "term"])

    return _texts(items, "item_id").mapInArrow(split, "item_id long, term binary").distinct()


def _statistics(docs: DataFrame, wanted: Iterable[bytes]) -> Statistics:
    """Counts over all documents.  Each task counts its own first; the sums have one row per term."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frozenset(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                n_docs += bool(found)
                n_terms += len(found)
                holding.update(shared.value.intersection(found))
        # Terms aren't empty, and hold no blank.
        rows = {b"": n_docs, b" ": n_terms, **holding}
        yield pa.RecordBatch.from_pydict({"term": [*rows], "n": [*rows.values()]})

    counted = _texts(docs, "doc_id").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = {bytes(r.term): r.n for r in counted.collect()}
    return Statistics(sums.pop(b"", 0), sums.pop(b" ", 0), sums)


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _index(pairs: Iterable[tuple[int, bytes]], statistics: Statistics) -> Index:
    places, postings = {}, defaultdict(list)
    for item, term in pairs:
        if statistics.holding.get(term):
            postings[term].append(places.setdefault(item, len(places)))
    weights = {t: _weight(statistics.documents, statistics.holding[t]) for t in postings}
    return Index([*places], weights, {t: np.array(p) for t, p in postings.items()})


def document_scores(text: bytes, index: Index, documents: int, all_terms: int) -> np.ndarray:
    """The score of one document for every item."""
    scores = np.zeros(len(index.items), np.int64)
    found = terms(text)
    known = [(t, n) for t, n in Counter(found).items() if t in index.weights]
    if known:
        # Long documents repeat terms more often, so their counts weigh less.
        length = 10 + 90 * len(found) * documents // all_terms
        values = [index.weights[t] * (1_000_000_000 * n // (1000 * n + 8 * length)) for t, n in known]
        hit = [index.postings[t] for t, _ in known]
        np.add.at(scores, np.concatenate(hit), np.repeat(values, [*map(len, hit)]))
    return scores


def _best_documents(docs: DataFrame, index: Index, statistics: Statistics, listed: int) -> DataFrame:
    """The ``listed`` best documents of each task for each item."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    documents, all_terms = statistics.documents, statistics.terms

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps = [[] for _ in index.items]
        least = np.ones(len(heaps), np.int64)  # score that a document needs to get into each heap
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                scores = document_scores(text.as_py(), index, documents, all_terms)
                for item in np.flatnonzero(scores >= least).tolist():
                    # The worst entry comes first: the lowest score, then the largest doc_id; null is larger still.
                    entry = (int(scores[item]), doc_id is not None, -(doc_id or 0))
                    if len(heaps[item]) < listed:
                        heappush(heaps[item], entry)
                    else:
                        heappushpop(heaps[item], entry)
                    if len(heaps[item]) == listed:
                        least[item] = heaps[item][0][0]
        for item, heap in zip(index.items, heaps, strict=True):
            rows = {
                "item_id": pa.array([item] * len(heap), pa.int64()),
                "doc_id": pa.array([-doc if known else None for _, known, doc in heap], pa.int64()),
                "score": pa.array([score for score, _, _ in heap], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(rows)

    return _texts(docs, "doc_id").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, listed: int = LISTED, index_pairs: int = INDEX_PAIRS) -> DataFrame:
    """Returns item_id, rank, doc_id and score of the ``listed`` best documents for each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  A document scores by the terms
    that it shares with an item: rare ones weigh more, repeats add less and less, and long
    documents count each repeat for less.  All counts are taken over whole texts and all documents.
    Equal scores go by ascending doc_id, a null one last.  Documents without a common term aren't
    listed, so items with a null or empty text have no rows.  Repeated documents are ranked each;
    rows that share an item_id are one item.  Other columns are ignored.
    """
    spark = docs.sparkSession
    let_workers_import()
    pairs = write_and_read(_item_terms(items), f"{new_work_dir(spark, 'ranked_search')}/item_terms")
    passes = max(1, -(-pairs.count() // index_pairs))
    own = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = []
    for i in range(passes):
        block = [(r.item_id, bytes(r.term)) for r in pairs.where(own == i).collect()]
        statistics = _statistics(docs, {term for _, term in block})
        found.append(_best_documents(docs, _index(block, statistics), statistics, listed))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= listed).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
