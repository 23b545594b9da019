"""The stages of the training-data pipeline on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpora import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(3)
    clean = {i: prose(rng, 150, "en" if i % 2 else "de") for i in range(20)}
    item, passage = prose(rng, 30, per_line=30), prose(rng, 70, per_line=70)
    words = clean[4].split(" ")
    words[40] = "changed"
    others = {
        50: clean[3], 51: " ".join(words).replace("\n", " "), 52: clean[4].replace("\n", " "),
        53: f"{prose(rng, 90)}\n{item}\n{prose(rng, 90)}", 54: f"{prose(rng, 99)}\n{passage}", 55: f"{passage}\n{prose(rng, 99)}",
        60: None, 61: "", 62: "12 3 ..",
    }
    rows = [(i, t, "en" if i % 2 else "de", None, None if t is None else len(t), "r") for i, t in (clean | others).items()]
    docs = spark.createDataFrame([*rows, rows[5]], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split(" ")[0] for c in COLUMNS.split(", ")]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        assert clean.keys() <= left[name].keys()
    first, second, third, fourth = left.values()
    assert not {60, 61, 62} & first.keys()
    assert 50 not in second and passage in second[54] and passage not in second[55]
    assert len({4, 51, 52} & third.keys()) == 1
    assert 53 in third and 53 not in fourth
    assert all(fourth[i] == t for i, t in clean.items())

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == fourth.keys() and all(r.restored for r in found)


def test_an_empty_table_passes_through(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
