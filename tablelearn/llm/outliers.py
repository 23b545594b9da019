"""Rejects documents whose text statistics lie far outside those of their language and source.

Location and scatter come from a minimum-covariance-determinant search per group, written
as grouped aggregations over all documents: rows near the current centre are kept, mean and
covariance are taken again from them, and so on.  Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.workspace import new_work_dir, read_table, write_and_read

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
]

#: Share of a group's rows that the scatter estimate rests on.
SUPPORT = 0.75
#: Refinements of the estimate; each needs two aggregations of the statistics.
STEPS = 3
#: Groups with fewer rows are estimated together: by language first, then all of them.
MIN_GROUP = 500
#: Makes the covariance of the central ``SUPPORT`` of a 5-dimensional normal cloud that of the whole.
CONSISTENCY = 1.41
#: Squared distance beyond which a row goes; one in 10^9 rows of a normal cloud would.
CUTOFF = 50.0

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Transformed statistics as SQL, with the least standard deviation that each is given:
#: most are constant in nearly all clean documents, where any deviation would look extreme.
DIMENSIONS = {
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.1),
    "symbols": ("ln(1 + n_symbols / (n_words + 1))", 0.02),
    "dup_lines": ("n_dup_lines / (n_lines + 1)", 0.1),
    "repeats": ("n_repeat_words / (n_words + 1)", 0.1),
    "capitals": ("n_capitals / (word_chars + 1)", 0.03),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and words, capitals.

    A null text counts as one without words.  Keeps doc_id, lang and source.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("body", F.lit(BLANKS))
    word_hashes = F.when(
        trimmed != "", F.transform(F.split(trimmed, f"[{BLANKS}]+"), lambda w: F.xxhash64(w))
    ).otherwise(F.array().cast("array<bigint>"))
    # The last two windows are short; a hash of fewer words equals no other.
    windows = F.transform(
        "hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))
    )
    # Where windows repeat: sort them with their places, keep those equal to a neighbour, and
    # add up the words they cover, of which windows that overlap share some.
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = F.filter(
        F.transform(
            "placed",
            lambda x, i: F.when(
                (F.get("placed", i - 1)["w"] == x["w"]) | (F.get("placed", i + 1)["w"] == x["w"]), x["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.aggregate(
        F.transform("repeated", lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get("repeated", i - 1), F.lit(-3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    has_repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (
        docs.select("doc_id", "lang", "source", text.alias("body"))
        .withColumn("lines", lines)
        .select(
            "doc_id", "lang", "source",
            word_hashes.alias("hashes"),
            F.length(F.regexp_replace("body", f"[{BLANKS}]+", "")).cast("long").alias("word_chars"),
            F.regexp_count("body", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )
        .withColumn("windows", windows)
        .withColumn("placed", F.when(has_repeats, placed))
        .withColumn("repeated", F.sort_array(repeated))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .withColumn("n_words", F.size("hashes").cast("long"))
        .select("doc_id", "lang", "source", *COUNTS)
    )


def _groups(points: DataFrame) -> DataFrame:
    """The estimation group of each (lang, source): itself, or a pool if it has few rows."""
    sizes = points.groupBy("lang", "source").agg(F.count("*").alias("n"))
    own = F.to_json(F.struct("lang", "source"))
    language = F.to_json(F.struct("lang"))
    few = sizes.where(F.col("n") < MIN_GROUP)
    pools = few.groupBy(F.col("lang").alias("pool_lang")).agg(F.sum("n").alias("pooled"))
    return sizes.join(pools, F.col("lang").eqNullSafe(F.col("pool_lang")), "left").select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"),
        F.when(F.col("n") >= MIN_GROUP, own)
        .when(F.col("pooled") >= MIN_GROUP, language)
        .otherwise("all").alias("group"),
    )


def _first_shape(points: DataFrame) -> DataFrame:
    """Per group the medians as centre and the quartile ranges as uncorrelated deviations."""
    quartiles = points.groupBy("group").agg(
        *[F.percentile_approx(d, [0.25, 0.5, 0.75], 10000).alias(d) for d in DIMENSIONS]
    )
    columns = {}
    for i, (d, (_, least)) in enumerate(DIMENSIONS.items()):
        columns[f"m{i}"] = F.col(d)[1]
        columns[f"l{i}_{i}"] = F.greatest((F.col(d)[2] - F.col(d)[0]) / 1.349, F.lit(least))
        columns |= {f"l{i}_{j}": F.lit(0.0) for j in range(i)}
    return quartiles.select("group", *[c.alias(name) for name, c in columns.items()])


def _shape(points: DataFrame) -> DataFrame:
    """Per group the mean and the Cholesky factor of the covariance of ``points``."""
    dims = list(DIMENSIONS)
    out = points.groupBy("group").agg(
        *[F.avg(d).alias(f"m{i}") for i, d in enumerate(dims)],
        *[F.covar_pop(dims[i], dims[j]).alias(f"s{i}_{j}") for i in range(len(dims)) for j in range(i + 1)],
    )
    for i, d in enumerate(dims):
        for j in range(i + 1):
            rest = F.col(f"s{i}_{j}") * CONSISTENCY
            for k in range(j):
                rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            if i == j:
                value = F.sqrt(F.greatest(rest, F.lit(0.0)) + DIMENSIONS[d][1] ** 2)
            else:
                value = rest / F.col(f"l{j}_{j}")
            out = out.withColumn(f"l{i}_{j}", value)
    return out.drop(*[f"s{i}_{j}" for i in range(len(dims)) for j in range(i + 1)])


def _with_distance(points: DataFrame, shape: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance of each row from its group's centre."""
    out = points.join(shape, "group")
    for i, d in enumerate(DIMENSIONS):
        rest = F.col(d) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}_{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}_{i}"))
    distance = sum((F.col(f"z{i}") ** 2 for i in range(len(DIMENSIONS))), F.lit(0.0))
    return out.select(*points.columns, distance.alias("distance"))


def judge_statistics(docs: DataFrame) -> DataFrame:
    """Returns doc_id, the text counts, base_failed, kept and distance of every document.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of its words in repeated three-word windows.  The others
    are kept if their squared distance from their group's centre is at most ``CUTOFF``.
    Estimates rest on documents that pass the base rules; distance is null for the others.
    Null languages and sources are groups of their own; a null text has no words; repeated
    rows stay repeated; columns other than doc_id, text, lang and source are ignored.
    """
    work = new_work_dir(docs.sparkSession, "outliers")
    statistics = write_and_read(text_statistics(docs), f"{work}/statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    statistics = statistics.withColumn("base_failed", failed)
    passed = statistics.where(~F.col("base_failed"))
    groups = write_and_read(_groups(passed), f"{work}/groups")
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    points = passed.join(groups, same).select(
        "doc_id", *COUNTS, "base_failed", "group", *[F.expr(sql).alias(d) for d, (sql, _) in DIMENSIONS.items()]
    )
    shape = write_and_read(_first_shape(points), f"{work}/shape-0")
    for step in range(1, STEPS + 1):
        measured = _with_distance(points, shape)
        nearest = measured.groupBy("group").agg(F.percentile_approx("distance", SUPPORT, 10000).alias("limit"))
        central = measured.join(nearest, "group").where(F.col("distance") <= F.col("limit"))
        shape = write_and_read(_shape(central), f"{work}/shape-{step}")
    judged = _with_distance(points, shape).select("doc_id", *COUNTS, "base_failed", "distance")
    rest = statistics.where("base_failed").select(
        "doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance")
    )
    kept = F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))
    return judged.unionByName(rest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "distance",
    )


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and verdict of every document, measured against its language and source."""
    return judge_statistics(read_table(spark, data_dir, "documents"))
