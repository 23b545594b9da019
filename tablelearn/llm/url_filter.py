"""Judges web addresses by a rule list and, where no rule fits, by gradient-boosted trees.

The trees see lexical features only: lengths, depth, digits, character entropy, query
parameters and how often the labelled addresses of the same host suffix were blocked.
Everything runs as column expressions and MLlib; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.workspace import new_work_dir, read_table, write_and_read

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: The list in force: the longest fitting rule decides.
RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

#: Labelled addresses that the trees are fitted on, at most; the pick depends on the address only.
MAX_TRAINING_URLS = 20_000

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "entropy",
    "parameters", "hyphens", "suffix_block_rate", "suffix_urls",
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", _PARTS, i), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def _decided(rules: Sequence[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        out = F.when(fits & F.col("path").startswith(rule.path), getattr(rule, value)).otherwise(out)
    return out


def _count(column: str, characters: str) -> Column:
    return F.length(column) - F.length(F.regexp_replace(column, f"[{characters}]", ""))


def _entropy(column: str) -> Column:
    """Bits per character, from the count of each distinct character."""
    n = F.length(column)
    counts = F.transform(
        F.array_distinct(F.split(column, "")),
        lambda c: (n - F.length(F.replace(F.col(column), c, F.lit("")))).cast("double"),
    )
    parts = F.transform(counts, lambda k: F.when(k > 0, k * F.log2(k)).otherwise(0.0))
    total = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
    return F.when(n > 0, F.log2(n.cast("double")) - total / n).otherwise(0.0)


def _lexical(urls: DataFrame) -> DataFrame:
    address = F.coalesce("url", F.lit(""))
    return urls.withColumn("address", address).withColumns({
        "url_length": F.length("address"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "depth": _count("path", "/"),
        "labels": _count("host", "."),
        "digit_ratio": _count("address", "0-9") / F.greatest(F.length("address"), F.lit(1)),
        "entropy": _entropy("address"),
        "parameters": _count("address", "="),
        "hyphens": _count("address", "\\-"),
        "suffix": F.substring_index("host", ".", -2),
    })


def judge_urls(
    urls: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES,
    max_training_urls: int = MAX_TRAINING_URLS,
) -> DataFrame:
    """Returns page_id, host, path, rule, verdict and block_probability of every row of ``urls``.

    ``urls`` has page_id and url, ``labelled`` has url and verdict (allow or block).  Where
    no rule fits, the verdict comes from trees fitted on at most ``max_training_urls``
    labelled addresses; the suffix statistics cover all of them.  Repeated rows stay
    repeated and other columns are ignored.  A null address is judged like an empty one.
    Without labelled addresses nothing speaks for blocking: probability 0, allowed.
    """
    spark = urls.sparkSession
    work = new_work_dir(spark, "url-filter")
    labels = with_host_and_path(labelled.select("url", "verdict").where(F.col("url").isNotNull()))
    labels = labels.withColumn("label", (F.col("verdict") == BLOCK).cast("double")).dropna(subset=["label"])
    suffixes = labels.groupBy(F.substring_index("host", ".", -2).alias("suffix")).agg(
        F.log1p(F.count("*")).alias("suffix_urls"),
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_block_rate"),
    )
    suffixes = write_and_read(suffixes, f"{work}/suffixes")
    picked = labels.orderBy(F.xxhash64("url"), "url", "label").limit(max_training_urls)
    picked = write_and_read(picked, f"{work}/training")

    def featured(rows: DataFrame) -> DataFrame:
        rows = _lexical(rows).join(suffixes, "suffix", "left")
        return rows.fillna({"suffix_block_rate": 0.5, "suffix_urls": 0.0})

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    judged = with_host_and_path(urls.select("page_id", "url")).withColumn("rule", _decided(rules, "text"))
    if picked.isEmpty():
        judged = judged.withColumn("block_probability", F.lit(0.0))
    else:
        trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1)
        model = trees.fit(assembler.transform(featured(picked)).select("features", "label"))
        judged = model.transform(assembler.transform(featured(judged)))
        judged = judged.withColumn("block_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(_decided(rules, "verdict"), learned)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page.

    The labelled addresses are the pages themselves: those that a rule blocks against all
    others.  So the trees block what looks more like the blocked pages than like the rest,
    and an address that merely resembles nothing on the list stays allowed.
    """
    pages = read_table(spark, data_dir, "pages")
    by_rule = F.coalesce(_decided(RULES, "verdict"), F.lit(ALLOW))
    return judge_urls(pages, with_host_and_path(pages.select("url")).withColumn("verdict", by_rule))
