"""Turns raw documents into training data: filtered, deduplicated, decontaminated, in pieces.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents`` of a folder.  Each stage
takes all documents that the one before it kept; its result is written and read back, so a
lost executor costs no more than the tasks of one stage.  The folder also holds ``benchmark``
with the test items, and the environment variable TOKENIZER_DIR names the piece vocabulary's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import contamination, language_id, line_chunks, near_duplicates, pieces
from tablelearn.llm.key_filter import split_rows
from tablelearn.workspace import new_work_dir, read_table, write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of undetermined language: null texts and those without a letter.

    The languages are learned from the column lang.  Without any such label every text would
    be undetermined, so then all that hold a letter stay.
    """
    model = language_id.fit_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return judged.where(F.col("language.name") != language_id.UNDETERMINED).select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages out that an earlier document has; documents left without text go.

    ``n_chars`` follows the new text.
    """
    shortened = line_chunks.remove_repeated_chunks(docs).where("text is not null")
    return shortened.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and one row of each doc_id."""
    groups = near_duplicates.group_near_duplicates(docs)
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    work = new_work_dir(spark, "one-of-each")
    _, kept = split_rows(docs, F.col("doc_id"), write_and_read(copies, f"{work}/copies"))
    repeated = docs.groupBy(F.col("doc_id").alias("key")).count().where("count > 1 and key is not null")
    several, single = split_rows(kept, F.col("doc_id"), write_and_read(repeated, f"{work}/repeated"))
    return single.unionByName(several.dropDuplicates(["doc_id"]))


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = contamination.find_contained(docs, read_table(spark, data_dir, "benchmark"))
    found = found.select(F.col("text_hash").alias("key")).distinct()
    found = write_and_read(found, f"{new_work_dir(spark, 'contaminated')}/texts")
    return split_rows(docs, F.xxhash64("text"), found)[1]


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as piece ids, with a check that decoding them restores its text."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.FILE))
    return pieces.encode_documents(docs, vocabulary)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's table."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_read(stage(spark, docs, data_dir), f"{work}/{number}")
    return docs
