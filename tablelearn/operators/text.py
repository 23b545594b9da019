"""Message corpus operators: labelling, cleaning, tokens, stop words, term counts, IDF.

The feature chain is the one the spam classifiers use, as MLlib stages:
``TextCleaner`` (punctuation deleted, null as empty) → ``Tokenizer`` (lower-case, split
at each single white-space character) → ``StopWordsRemover`` (case ignored) →
``HashingTF`` → ``IDF``.  The table-shaped operators below give the same tokens and
buckets as rows, for reports and checks.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.text import DEFAULT_NUM_FEATURES, strip_punctuation

# The four message files and what each one means: (category, is_test).
MESSAGE_FILES = {
    "spam_training.txt": ("spam", False),
    "nospam_training.txt": ("nospam", False),
    "spam_testing.txt": ("spam", True),
    "nospam_testing.txt": ("nospam", True),
}


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage deleting the 32 ASCII punctuation characters; null text becomes ''.

    A native column expression (no Python UDF), and saved and loaded with the pipeline.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol: str | None = None, outputCol: str | None = None):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), strip_punctuation(F.col(self.getInputCol())))


def label_corpus(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels message lines by their file: (corpus, quarantine of lines from unknown files).

    ``lines`` has ``line_id, source_file, value``.  The corpus has ``line_id, sentence,
    category, is_test`` with the text unchanged (null stays null).
    """
    category = F.lit(None).cast("string")
    is_test = F.lit(None).cast("boolean")
    for name, (cat, test) in MESSAGE_FILES.items():
        category = F.when(F.col("source_file") == name, F.lit(cat)).otherwise(category)
        is_test = F.when(F.col("source_file") == name, F.lit(test)).otherwise(is_test)
    labelled = lines.select(
        "line_id",
        "source_file",
        F.col("value").alias("sentence"),
        category.alias("category"),
        is_test.alias("is_test"),
    )
    corpus = labelled.filter(F.col("category").isNotNull()).drop("source_file")
    quarantine = labelled.filter(F.col("category").isNull()).select(
        "line_id", "source_file", "sentence", F.lit("unknown_file").alias("reason")
    )
    return corpus, quarantine


def side(is_test: str = "is_test"):
    return F.when(F.col(is_test), F.lit("testing")).otherwise(F.lit("training"))


def load_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The distinct words of a stop list as a Python list: a parameter of the fitted chain."""
    return sorted(r[0] for r in stop_words.select(column).dropna().distinct().collect())


def feature_stages(stop_words: list[str], input_col: str = "sentence") -> list:
    """Cleaning, tokenising and stop-word stages, ending in column ``filtered``."""
    return [
        TextCleaner(inputCol=input_col, outputCol="cleaned"),
        Tokenizer(inputCol="cleaned", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=stop_words, caseSensitive=False),
    ]


def clean(df: DataFrame, input_col: str = "sentence", output_col: str = "cleaned") -> DataFrame:
    return TextCleaner(inputCol=input_col, outputCol=output_col).transform(df)


def tokenize(df: DataFrame, input_col: str = "sentence") -> DataFrame:
    """Adds ``cleaned`` and ``tokens``."""
    return Tokenizer(inputCol="cleaned", outputCol="tokens").transform(clean(df, input_col))


def filter_tokens(df: DataFrame, stop_words: list[str], input_col: str = "sentence") -> DataFrame:
    """Adds ``cleaned``, ``tokens`` and ``filtered`` (stop words removed, case ignored)."""
    remover = StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=stop_words, caseSensitive=False)
    return remover.transform(tokenize(df, input_col))


def hashed_counts(
    df: DataFrame,
    tokens_col: str = "filtered",
    num_features: int = DEFAULT_NUM_FEATURES,
    keep: tuple[str, ...] = ("line_id",),
) -> DataFrame:
    """One row per line and non-empty bucket: ``keep`` columns, ``bucket, tf`` (per row, no shuffle)."""
    hashed = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features).transform(df)
    vector = hashed.select(*keep, F.unwrap_udt("_tf").alias("_tf"))
    return vector.select(*keep, F.inline(F.arrays_zip("_tf.indices", "_tf.values"))).select(
        *keep, F.col("indices").alias("bucket"), F.col("values").alias("tf")
    )


def idf_weights(training_counts: DataFrame, n_docs: int, min_doc_freq: int = 5) -> DataFrame:
    """Per bucket: ``idf = ln((N+1)/(df+1))`` over training lines, 0 when df < min_doc_freq.

    ``training_counts`` holds the ``line_id, bucket, tf`` rows of the training lines and
    ``n_docs`` is N, the number of training lines (lines without terms count too).  The
    result has at most ``num_features`` rows.
    """
    doc_freq = training_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return doc_freq.select(
        "bucket",
        F.when(F.col("df") >= min_doc_freq, F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1)))
        .otherwise(F.lit(0.0))
        .alias("idf"),
    )


def term_line_counts(filtered: DataFrame) -> DataFrame:
    """Per category and term (empty token excluded): lines holding it and its occurrences."""
    # A plain explode would have Spark make all tokens once more, to leave out lines without any.
    per_line = (
        filtered.select("line_id", "category", F.explode_outer("filtered").alias("term"))
        .filter(F.col("term") != "")
        .groupBy("line_id", "category", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_line.groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").alias("occurrences")
    )
