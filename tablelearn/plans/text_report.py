"""Message corpus jobs: ingest, cleaning, tokens, term statistics and data-quality reports.

Each job takes a ``SparkSession`` and the folder holding ``sms_lines.parquet`` (message
lines with their file name) and, where stop words matter, ``stop_words.parquet``.
The ``*_SQL`` constants state the same results in DuckDB SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.text import is_blank
from tablelearn.operators import text as T
from tablelearn.operators.sampling import seeded_order
from tablelearn.sources.files import read_message_files
from tablelearn.workspace import new_work_dir, parts_for, read_table, spread, write_and_read

#: Lines, about, whose terms one task counts.
LINES_PER_PART = 100_000


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus ``line_id, sentence, category, is_test`` (unknown files left out)."""
    return T.label_corpus(read_table(spark, data_dir, "sms_lines"))[0]


def corpus_of_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus ``sentence, category, is_test`` of the four plain text files in a folder."""
    lines = read_message_files(spark, {name: f"{folder}/{name}" for name in T.MESSAGE_FILES})
    labelled, _ = T.label_corpus(lines.withColumn("line_id", F.lit(None).cast("long")))
    return labelled.select("sentence", "category", "is_test")


def stop_list(spark: SparkSession, data_dir: str) -> list[str]:
    return T.load_stop_words(read_table(spark, data_dir, "stop_words"))


def filtered_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with ``cleaned``, ``tokens`` and ``filtered`` token columns."""
    return T.filter_tokens(spread(corpus(spark, data_dir)), stop_list(spark, data_dir))


def sms_corpus_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels every message line by its file and writes the corpus and a quarantine table."""
    lines = read_table(spark, data_dir, "sms_lines").select("line_id", "source_file", "value")
    labelled, quarantine = T.label_corpus(lines)
    path = out_dir or new_work_dir(spark, "sms_corpus_ingest")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    return write_and_read(labelled, f"{path}/corpus")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its ASCII punctuation deleted (null as empty)."""
    lines = read_table(spark, data_dir, "sms_lines")
    return T.clean(lines, "value").select("line_id", "cleaned")


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's ordered lower-case tokens, as the classifier sees them."""
    lines = read_table(spark, data_dir, "sms_lines")
    return T.tokenize(lines, "value").select("line_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's tokens without stop words (case ignored), order and repeats kept."""
    lines = read_table(spark, data_dir, "sms_lines")
    return T.filter_tokens(lines, stop_list(spark, data_dir), "value").select("line_id", "filtered")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and non-empty bucket of 13,000: the count of its filtered tokens there."""
    lines = spread(read_table(spark, data_dir, "sms_lines"))
    filtered = T.filter_tokens(lines, stop_list(spark, data_dir), "value")
    return T.hashed_counts(filtered, "filtered", 13000)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by IDF fitted on the training lines only."""
    docs = filtered_corpus(spark, data_dir)
    counts = T.hashed_counts(docs, "filtered", 13000, keep=("line_id", "is_test"))
    n_docs = docs.filter(~F.col("is_test")).count()
    idf = T.idf_weights(counts.filter(~F.col("is_test")), n_docs, min_doc_freq=5)
    # At most 13,000 buckets: a bounded table, safe to broadcast.
    return counts.join(F.broadcast(idf), "bucket", "left").select(
        "line_id", "bucket", (F.col("tf") * F.coalesce("idf", F.lit(0.0))).alias("weight")
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories numbered by training frequency (ties alphabetical); unknown test classes fail."""
    docs = corpus(spark, data_dir)
    counts = docs.groupBy("category").agg(
        F.count_if(~F.col("is_test")).alias("training_lines"), F.count(F.lit(1)).alias("all_lines")
    )
    unseen = counts.filter(F.col("training_lines") == 0).select("category").limit(20).collect()
    if unseen:
        names = ", ".join(r[0] for r in unseen)
        raise ValueError(f"categories found only in testing lines cannot be indexed: {names}")
    order = Window.orderBy(F.col("training_lines").desc(), F.col("category").asc())
    return counts.select(
        "category", (F.row_number().over(order) - 1).cast("double").alias("label"), "training_lines"
    )


def shuffled_corpus(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The training corpus with ``position``: a seeded permutation, stable over runs."""
    training = corpus(spark, data_dir).filter(~F.col("is_test")).select("line_id", "sentence", "category")
    return seeded_order(training, "line_id", seed, "position").select("line_id", "sentence", "category", "position")


def _nonblank_text(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sentence").isNotNull() & (F.col("sentence") != "") & ~is_blank("sentence"))


def message_train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts found in both training and testing files, with line counts and categories."""
    docs = _nonblank_text(corpus(spark, data_dir))
    return (
        docs.groupBy("sentence")
        .agg(
            F.count_if(~F.col("is_test")).alias("training_lines"),
            F.count_if(F.col("is_test")).alias("testing_lines"),
            F.sort_array(F.collect_set("category")).alias("categories"),
        )
        .filter((F.col("training_lines") > 0) & (F.col("testing_lines") > 0))
    )


def message_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts found under both classes, with the number of spam and nospam lines."""
    docs = _nonblank_text(corpus(spark, data_dir))
    return (
        docs.groupBy("sentence")
        .agg(
            F.count_if(F.col("category") == "spam").alias("spam_lines"),
            F.count_if(F.col("category") == "nospam").alias("nospam_lines"),
        )
        .filter((F.col("spam_lines") > 0) & (F.col("nospam_lines") > 0))
    )


def message_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message file: line counts, null, empty and blank lines, distinct texts, lengths."""
    lines = read_table(spark, data_dir, "sms_lines")
    v = F.col("value")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v.isNull()).alias("null_lines"),
        F.count_if(v == "").alias("empty_lines"),
        F.count_if(is_blank(v)).alias("blank_lines"),
        F.countDistinct(v).alias("distinct_texts"),
        F.avg(F.char_length(v)).alias("mean_chars"),
        F.max(F.char_length(v)).cast("int").alias("max_chars"),
    )


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and term: training lines holding the term and its total occurrences.

    Nearly every term of a line is a group of its own before lines are counted, so lines are
    dealt into more parts the more there are.
    """
    lines = corpus(spark, data_dir).filter(~F.col("is_test"))
    dealt = lines.repartition(parts_for(lines, LINES_PER_PART), "line_id")
    docs = T.filter_tokens(dealt, stop_list(spark, data_dir))
    return T.term_line_counts(docs).select("category", "term", "lines", "occurrences")


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per class, the k terms found in most training lines."""
    stats = term_document_frequency(spark, data_dir)
    w = Window.partitionBy("category").orderBy(
        F.col("lines").desc(), F.col("occurrences").desc(), F.col("term").asc()
    )
    return (
        stats.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "term", "lines", "occurrences")
    )


def approx_distinct_terms_per_class(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per class and side, an estimate of the number of distinct non-empty terms."""
    docs = filtered_corpus(spark, data_dir)
    terms = docs.select("category", T.side().alias("side"), F.explode_outer("filtered").alias("term"))
    return terms.groupBy("category", "side").agg(
        F.approx_count_distinct(F.when(F.col("term") != "", F.col("term")), rsd).alias("distinct_terms")
    )


# --- Reference SQL (DuckDB dialect) over tables sms_lines and stop_words --------------

# File name → category and side; cleaning deletes the 32 ASCII punctuation characters.
CORPUS_SQL = """corpus AS (
  SELECT line_id, value AS sentence,
         CASE WHEN source_file IN ('spam_training.txt', 'spam_testing.txt') THEN 'spam' ELSE 'nospam' END AS category,
         source_file IN ('spam_testing.txt', 'nospam_testing.txt') AS is_test
  FROM sms_lines
  WHERE source_file IN ('spam_training.txt', 'nospam_training.txt', 'spam_testing.txt', 'nospam_testing.txt')
)"""

CLEANED_SQL = """cleaned AS (
  SELECT line_id, regexp_replace(coalesce(value, ''), '[!-/:-@\\[-`{-~]', '', 'g') AS cleaned FROM sms_lines
)"""

# Split at each single white-space character; drop trailing empty pieces; '' gives [''].
TOKENS_SQL = f"""{CLEANED_SQL},
pieces AS (SELECT line_id, cleaned, string_split_regex(lower(cleaned), '[ \\t\\n\\x0b\\x0c\\r]') AS p FROM cleaned),
tokens AS (
  SELECT line_id,
         CASE WHEN cleaned = '' THEN ['']
              WHEN list_position(list_transform(p, lambda x: x <> ''), true) IS NULL THEN []::VARCHAR[]
              ELSE p[1 : len(p) - list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) + 1]
         END AS tokens
  FROM pieces
)"""

FILTERED_SQL = f"""{TOKENS_SQL},
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words),
exploded AS (SELECT line_id, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS i FROM tokens),
kept AS (SELECT e.* FROM exploded e WHERE lower(e.t) NOT IN (SELECT w FROM stops)),
filtered AS (
  SELECT tk.line_id, coalesce((SELECT list(k.t ORDER BY k.i) FROM kept k WHERE k.line_id = tk.line_id), []::VARCHAR[]) AS filtered
  FROM tokens tk
)"""

SMS_CORPUS_INGEST_SQL = f"""
WITH {CORPUS_SQL} SELECT line_id, sentence, category, is_test FROM corpus
"""

CLEAN_TEXT_SQL = f"""
WITH {CLEANED_SQL} SELECT line_id, cleaned FROM cleaned
"""

TOKENIZE_TEXT_SQL = f"""
WITH {TOKENS_SQL} SELECT line_id, tokens FROM tokens
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH {FILTERED_SQL} SELECT line_id, filtered FROM filtered
"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH {CORPUS_SQL}, {FILTERED_SQL},
terms AS (SELECT c.category, f.line_id, unnest(f.filtered) AS term FROM filtered f JOIN corpus c USING (line_id)
          WHERE NOT c.is_test)
SELECT category, term, count(DISTINCT line_id) AS lines, count(*) AS occurrences
FROM terms WHERE term <> '' GROUP BY category, term
"""

TOP_TERMS_PER_CLASS_SQL = f"""
WITH s AS ({TERM_DOCUMENT_FREQUENCY_SQL})
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY lines DESC, occurrences DESC, term) AS INTEGER) AS rank,
       term, lines, occurrences
FROM s QUALIFY rank <= 20
"""

LABEL_INDEX_SQL = f"""
WITH {CORPUS_SQL},
c AS (SELECT category, count(*) AS training_lines FROM corpus WHERE NOT is_test GROUP BY category)
SELECT category, CAST(row_number() OVER (ORDER BY training_lines DESC, category) - 1 AS DOUBLE) AS label, training_lines
FROM c
"""

_NONBLANK = "sentence IS NOT NULL AND sentence <> '' AND NOT regexp_full_match(sentence, '[ \\t\\n\\x0b\\x0c\\r]+')"

MESSAGE_TRAIN_TEST_OVERLAP_SQL = f"""
WITH {CORPUS_SQL}
SELECT sentence, count(*) FILTER (WHERE NOT is_test) AS training_lines, count(*) FILTER (WHERE is_test) AS testing_lines,
       list_sort(list(DISTINCT category)) AS categories
FROM corpus WHERE {_NONBLANK}
GROUP BY sentence HAVING training_lines > 0 AND testing_lines > 0
"""

MESSAGE_CONFLICTING_LABELS_SQL = f"""
WITH {CORPUS_SQL}
SELECT sentence, count(*) FILTER (WHERE category = 'spam') AS spam_lines,
       count(*) FILTER (WHERE category = 'nospam') AS nospam_lines
FROM corpus WHERE {_NONBLANK}
GROUP BY sentence HAVING spam_lines > 0 AND nospam_lines > 0
"""

MESSAGE_LENGTH_PROFILE_SQL = """
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS null_lines,
       count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \\t\\n\\x0b\\x0c\\r]+')) AS blank_lines,
       count(DISTINCT value) AS distinct_texts, avg(length(value)) AS mean_chars,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM sms_lines GROUP BY source_file
"""
