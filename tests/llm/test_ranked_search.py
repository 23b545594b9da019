"""Ranked search against scoring every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tablelearn.llm.ranked_search import rank_documents
from tests.llm.corpora import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, listed):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    rows = set()
    for item_id, own in wanted.items():
        scores = []
        for doc_id, c in counts:
            length = 10 + 90 * c.total() * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in own & c.keys()
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows |= {(item_id, r, None if no else d, -s) for r, (s, no, d) in enumerate(sorted(scores)[:listed], 1)}
    return rows


@pytest.mark.parametrize("index_pairs", [10**6, 60])
def test_equals_scoring_every_pair(spark, index_pairs):
    rng = random.Random(7)
    docs = [(i, prose(rng, rng.randint(1, 120), rng.choice(["en", "de", "fr"]))) for i in range(400)]
    docs += [(500 + i, docs[9][1]) for i in range(30)] + [docs[9]] * 3  # ties and repeated rows
    docs += [(600, None), (601, ""), (602, " .,;"), (603, "Ünder_Score a\x00b A-1"), (604, "the " * 300_000), (None, docs[9][1])]
    items = [(i, prose(rng, 15, rng.choice(["en", "de"]))) for i in range(12)]
    items += [(20, docs[9][1]), (21, None), (22, ""), (23, "ÜNDER score b"), (24, "nowhereatall"), (3, "the and"), items[4], (25, "the the")]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int").repartition(5)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    found = {tuple(r) for r in rank_documents(table, wanted, index_pairs=index_pairs).collect()}
    assert found == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
