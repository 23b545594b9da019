"""Groups documents whose sets of five-word shingles are alike, by MinHash with exact confirmation.

One-permutation sketches with densified bins are cut into bands; texts that agree in a band
share a bucket.  Each text is first compared with its bucket's centre, the text nearest to the
bucket's most common bins, which ties most copies to their original.  Where that leaves texts
of a bucket unconnected, they become centres of further stars, one after the other, until every
pair of the bucket is either connected or compared.  Links are confirmed on the full shingle
sets and followed to connected components.  No step returns more links than it was given texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.key_filter import may_match
from tablelearn.llm.shingles import mixed, one_permutation_sketches, shingle_sets
from tablelearn.llm.text_udfs import text_udf
from tablelearn.workspace import new_work_dir, read_table, write_and_read

#: Two texts are linked if this percentage of their shingles taken together is common.
MIN_PERCENT = 75
#: Bands and bins of a band: a pair at the limit shares no bucket once in 500,000 times.
BANDS, BAND_BINS = 24, 3
#: Pairs with a smaller share of equal bins are not compared in full, if both sets have at least
#: ``SURE_SIZE`` shingles.  A pair at the limit falls below it once in two million times.
MIN_EQUAL_BINS, SURE_SIZE = 0.5, 300
#: Texts, about, that a bucket's most common bins are taken from.
PROFILED = 64
#: Shingles, about, on each side of a block of pairs; larger buckets make several blocks.  Every
#: text counts ``TEXT_COST`` more, as comparing many short ones takes time too.
BLOCK, TEXT_COST = 300_000, 300

SKETCH = "size long, digest binary, keys array<bigint>, bins binary"


def _sketch(texts: list[str]) -> pd.DataFrame:
    """Size and digest of each text's shingle set, its band keys and a byte of each bin.

    The digest of an empty set is null.
    """
    sets = shingle_sets(texts)
    bins = one_permutation_sketches(sets, BANDS * BAND_BINS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for i in range(BAND_BINS):
        keys = mixed(keys + bins[:, i::BAND_BINS])
    return pd.DataFrame({
        "size": [len(s) for s in sets],
        "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
        "keys": list(keys.view(np.int64)),
        "bins": [row.tobytes() for row in bins.astype(np.uint8)],
    })


def _stacked(bins: Iterable[bytes]) -> np.ndarray:
    """Sketches as rows of bytes."""
    return np.frombuffer(b"".join(bins), np.uint8).reshape(-1, BANDS * BAND_BINS)


def _equal_bins(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of equal bins of two sketches."""
    return pd.Series((_stacked(left) == _stacked(right)).mean(axis=1))


def _common_bins(buckets: pd.Series) -> pd.Series:
    """The most common value of each bin in lists of sketches."""
    out = []
    for bins in buckets:
        rows = _stacked(bins)
        counts = np.zeros((rows.shape[1], 256), np.int32)
        np.add.at(counts, (np.arange(rows.shape[1]), rows), 1)
        out.append(counts.argmax(axis=1).astype(np.uint8).tobytes())
    return pd.Series(out, dtype=object)


def star_links(sets: list[np.ndarray], components: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links between texts of different components that join all that belong together.

    ``left`` and ``right`` are the places of the texts to compare with each other.  Each text on
    the left is compared with all on the right that it isn't connected with yet, on the full
    sets; one link for each component that it reaches is enough.
    """
    sizes, label = np.array([len(s) for s in sets]), np.unique(components, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[member] > 1
    owner, member = owner[shared], member[shared]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    of_right = np.isin(owner, right)
    right_owner, right_member = owner[of_right], member[of_right]
    marked, links = np.zeros(len(times), bool), []
    for i in left:
        if (label[right] == label[i]).all():
            continue
        own = member[ends[i] : ends[i + 1]]
        marked[own] = True
        common = np.bincount(right_owner[marked[right_member]], minlength=len(sets))[right]
        marked[own] = False
        alike = right[(100 * common >= MIN_PERCENT * (sizes[i] + sizes[right] - common)) & (label[right] != label[i])]
        for other, first in zip(*np.unique(label[alike], return_index=True), strict=True):
            links.append((int(i), int(alike[first])))
            label[label == other] = label[i]
    return links


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    """The links a, b that connect the texts of one block; its two sides are compared with each other."""
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    chunk = block["chunk"].to_numpy()
    sides = sorted((np.flatnonzero(chunk == c) for c in (chunk.min(), chunk.max())), key=len)
    nodes = block["node"].to_numpy()
    links = star_links(sets, block["component"].to_numpy(), *sides)
    return pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]})


def _packed_sets(texts: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"shingles": [s.tobytes() for s in shingle_sets(texts)]})


def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether the full shingle sets of two texts reach ``MIN_PERCENT``."""
    found = []
    for texts in zip(left, right, strict=True):
        one, other = shingle_sets(texts)
        common = len(np.intersect1d(one, other, assume_unique=True))
        found.append(100 * common >= MIN_PERCENT * (len(one) + len(other) - common))
    return pd.Series(found, dtype=bool)


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """Those of the pairs a, b whose texts are alike, written to ``path``."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.struct("size", "bins").alias(f"s{c}"))
    small, large = F.least("sa.size", "sb.size"), F.greatest("sa.size", "sb.size")
    near = F.pandas_udf(_equal_bins, "double")("sa.bins", "sb.bins") >= MIN_EQUAL_BINS
    pairs = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.where(100 * small >= MIN_PERCENT * large).where((small < SURE_SIZE) | near).select("a", "b")
    pairs = write_and_read(pairs, f"{path}/pairs")

    # Only texts that a pair needs take part in the joins.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(F.xxhash64("node").alias("key"))
    texts = docs.where(F.col("text").isNotNull()).where(may_match(wanted, F.xxhash64("doc_id")))
    one, other = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"t{c}")) for c in ("a", "b"))
    alike = F.pandas_udf(_alike, "boolean")("ta", "tb")
    return write_and_read(pairs.join(one, "a").join(other, "b").where(alike).select("a", "b").distinct(), f"{path}/links")


def _with_centres(members: DataFrame) -> DataFrame:
    """Each text of a bucket with the bucket's centre, as pairs a, b."""
    sampled = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("members") / PROFILED)) == 0
    common = members.where(sampled).groupBy("key").agg(F.collect_list("bins").alias("lists"))
    common = common.select("key", F.pandas_udf(_common_bins, "binary")("lists").alias("common"))
    near = members.join(common, "key").select("key", "node", F.pandas_udf(_equal_bins, "double")("bins", "common").alias("near"))
    centres = near.groupBy("key").agg(F.max_by("node", F.struct("near", "node")).alias("centre"))
    pairs = members.join(centres, "key").where("node <> centre")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))


def _further_links(members: DataFrame, components: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """Links a, b between alike texts of a bucket that ``components`` doesn't connect yet.

    A bucket's largest component is not compared with itself.  It and the rest are dealt into
    chunks, and each pair of chunks is a block, so no task holds a large bucket.
    """
    members = members.select("key", "node", (F.col("size") + TEXT_COST).alias("cost")).join(components, "node", "left")
    members = write_and_read(members.withColumn("component", F.coalesce("component", "node")), f"{path}/members")
    sizes = members.groupBy("key", "component").agg(F.sum("cost").alias("n"))
    sizes = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    chunks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.where("n > main.n").select(
        "key", F.col("main.component").alias("main"),
        chunks(F.col("n") - F.col("main.n")).alias("rest_chunks"), chunks(F.col("main.n")).alias("main_chunks"),
    )
    spot, is_main = F.xxhash64("node", "key"), F.col("component") == F.col("main")
    chunk = F.when(is_main, F.col("rest_chunks") + F.pmod(spot, "main_chunks")).otherwise(F.pmod(spot, "rest_chunks"))
    others = F.col("rest_chunks") + F.when(is_main, 0).otherwise(F.col("main_chunks"))
    dealt = members.join(sizes, "key").withColumn("chunk", chunk.cast("int")).select(
        "key", "chunk", F.explode(F.sequence(F.lit(0), (others - 1).cast("int"))).alias("other"),
        "node", F.xxhash64("component").alias("component"),
    )
    dealt = write_and_read(dealt, f"{path}/dealt")
    wanted = dealt.select(F.xxhash64("node").alias("key"))
    texts = docs.where(F.col("text").isNotNull()).where(may_match(wanted, F.xxhash64("doc_id")))
    sets = texts.select(F.col("doc_id").alias("node"), text_udf(_packed_sets, "shingles binary")("text")["shingles"].alias("shingles"))
    low, high = F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")
    node = dict(docs.dtypes)["doc_id"]
    links = dealt.join(sets, "node").groupBy("key", low, high).applyInPandas(_block_links, f"a {node}, b {node}")
    return write_and_read(links.distinct(), f"{path}/links")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Returns doc_id, n_shingles, component_id and kept for every row of ``docs``.

    ``component_id`` is the least doc_id that links lead to, the document's own included;
    ``kept`` marks the document that bears it.  Texts without words, and nulls, are linked
    with nothing.  Rows that share a doc_id count as one document and share a component.
    A row without doc_id has no component and is kept.  Other columns are ignored.
    """
    work = new_work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    sketches = docs.select("doc_id", text_udf(_sketch, SKETCH)("text").alias("s"))
    sketches = write_and_read(sketches.select("doc_id", "s.*"), f"{work}/sketches")
    known = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())

    # Equal sets are one node, named by its least doc_id, so copies cost nothing from here on.
    classes = write_and_read(known.groupBy("digest").agg(F.min("doc_id").alias("node")), f"{work}/classes")
    nodes = known.withColumnRenamed("doc_id", "node").join(classes, ["digest", "node"], "left_semi")

    # Rows that share a doc_id with different texts belong together.
    same = known.join(classes, "digest").where("doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    same = same.join(classes.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")

    entries = nodes.select("node", F.explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("same"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("same2"),
    )
    # Texts that are alike share many buckets; of those with the same members one is enough.
    buckets = buckets.where("members > 1").groupBy("a", "b", "members", "same", "same2").agg(F.min("key").alias("key"))
    buckets = write_and_read(buckets, f"{work}/buckets")
    crowded = entries.join(buckets.where("members > 2").select("key", "members"), "key")
    crowded = write_and_read(crowded.join(nodes.select("node", "size", "bins"), "node"), f"{work}/crowded")
    pairs = buckets.where("members = 2 and a <> b").select("a", "b").unionByName(_with_centres(crowded))
    links = _confirmed(pairs, nodes, docs, f"{work}/centres").unionByName(same)
    components = connected_components(links)
    more = _further_links(crowded, components, docs, f"{work}/others")
    components = connected_components(more.unionByName(components.select(F.col("component").alias("a"), F.col("node").alias("b"))))

    named = classes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")
    )
    found = known.select("doc_id", "size", "digest").join(named, "digest").select("doc_id", "size", "component_id")
    rest = sketches.where(F.col("digest").isNull() | F.col("doc_id").isNull()).select(
        "doc_id", "size", F.col("doc_id").alias("component_id")
    )
    return found.unionByName(rest).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it stays."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
