"""Message jobs against reference SQL, hand-sized cases, and MLlib's own feature stages."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from tablelearn.operators import text as T
from tablelearn.plans import text_report as Q
from tests.conftest import assert_same, duck

CASES = [
    (Q.sms_corpus_ingest, Q.SMS_CORPUS_INGEST_SQL),
    (Q.clean_text, Q.CLEAN_TEXT_SQL),
    (Q.tokenize_text, Q.TOKENIZE_TEXT_SQL),
    (Q.remove_stop_words, Q.REMOVE_STOP_WORDS_SQL),
    (Q.term_document_frequency, Q.TERM_DOCUMENT_FREQUENCY_SQL),
    (Q.top_terms_per_class, Q.TOP_TERMS_PER_CLASS_SQL),
    (Q.label_index, Q.LABEL_INDEX_SQL),
    (Q.message_train_test_overlap, Q.MESSAGE_TRAIN_TEST_OVERLAP_SQL),
    (Q.message_conflicting_labels, Q.MESSAGE_CONFLICTING_LABELS_SQL),
    (Q.message_length_profile, Q.MESSAGE_LENGTH_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_hand_sized_tokens(spark):
    rows = [
        (1, "Don't  STOP - now!"),
        (2, " a b  "),
        (3, "a\tb\nc"),
        (4, "£5 e-mail café…"),
        (5, ""),
        (6, "!!!"),
        (7, "   "),
        (8, None),
    ]
    df = spark.createDataFrame(rows, "line_id long, sentence string")
    out = {r.line_id: (r.tokens, r.filtered) for r in T.filter_tokens(df, ["a", "now"]).collect()}
    assert out[1] == (["dont", "", "stop", "", "now"], ["dont", "", "stop", ""])
    assert out[2] == (["", "a", "b"], ["", "b"])
    assert out[3] == (["a", "b", "c"], ["b", "c"])
    assert out[4] == (["£5", "email", "café…"], ["£5", "email", "café…"])
    assert out[5] == ([""], [""])
    assert out[6] == ([""], [""])
    assert out[7] == ([], [])
    assert out[8] == ([""], [""])


def test_known_buckets(spark):
    lines = spark.createDataFrame([(1, ["free", "winner", "free", "café", ""]), (2, [])], "line_id long, filtered array<string>")
    rows = [tuple(r) for r in T.hashed_counts(lines).collect()]
    assert sorted(rows) == [(1, 620, 1.0), (1, 6061, 1.0), (1, 8073, 2.0), (1, 9372, 1.0)]


def test_tfidf_equals_mllib_idf(spark, sf0001):
    docs = Q.filtered_corpus(spark, sf0001)
    mine = {(r.line_id, r.bucket): r.weight for r in Q.tfidf_features(spark, sf0001).collect()}
    hashed = HashingTF(inputCol="filtered", outputCol="tf", numFeatures=13000).transform(docs)
    model = IDF(inputCol="tf", outputCol="w", minDocFreq=5).fit(hashed.filter(~F.col("is_test")))
    theirs = {}
    for r in model.transform(hashed).select("line_id", "tf", "w").collect():
        for i, c in zip(r.tf.indices, r.w.toArray()[r.tf.indices]):
            theirs[(r.line_id, int(i))] = float(c)
    assert mine.keys() == theirs.keys()
    for k, v in theirs.items():
        assert mine[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_shuffled_corpus_is_a_seeded_permutation(spark, sf001):
    a = Q.shuffled_corpus(spark, sf001, seed=1)
    b = Q.shuffled_corpus(spark, sf001, seed=2)
    training = Q.corpus(spark, sf001).filter(~F.col("is_test"))
    ra = {r.line_id: r.position for r in a.collect()}
    rb = {r.line_id: r.position for r in b.collect()}
    n = training.count()
    assert sorted(ra.values()) == list(range(n))
    assert set(ra) == {r.line_id for r in training.select("line_id").collect()}
    assert ra != rb
    again = {r.line_id: r.position for r in Q.shuffled_corpus(spark, sf001, seed=1).repartition(3).collect()}
    assert again == ra


def test_approx_terms_within_bounds(spark, sf001):
    approx = {(r.category, r.side): r.distinct_terms for r in Q.approx_distinct_terms_per_class(spark, sf001).collect()}
    docs = Q.filtered_corpus(spark, sf001)
    exact = (
        docs.select("category", T.side().alias("side"), F.explode("filtered").alias("t"))
        .filter(F.col("t") != "")
        .groupBy("category", "side")
        .agg(F.countDistinct("t").alias("n"))
        .collect()
    )
    assert len(approx) == 4
    for r in exact:
        est = approx[(r.category, r.side)]
        assert abs(est - r.n) <= max(0.05 * r.n, 2 if r.n < 40 else 0)


def test_terms_of_more_lines_are_counted_in_more_parts(spark, tmp_path, monkeypatch):
    # Messages made up for this test.
    lines = [(i, "spam_training.txt", f"the prize prize {i}") for i in range(20)] + [(20, "spam_testing.txt", "prize")]
    spark.createDataFrame(lines, "line_id long, source_file string, value string").write.parquet(f"{tmp_path}/sms_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    asked = []
    monkeypatch.setattr(Q, "parts_for", lambda df, n: asked.append((df.count(), n)) or 20)
    found = Q.term_document_frequency(spark, str(tmp_path))
    assert asked == [(20, Q.LINES_PER_PART)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line_id" in plan and ", 20), REPARTITION_BY_NUM" in plan
    # Tokens are made after lines are dealt out, and only there.
    assert plan.count("regexp_replace") == 1
    rows = {(r.category, r.term): (r.lines, r.occurrences) for r in found.collect()}
    assert rows == {("spam", "prize"): (20, 40)} | {("spam", str(i)): (1, 1) for i in range(20)}


def test_top_terms_come_from_lines_counted_in_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(Q, "parts_for", lambda df, n: 20)
    plan = Q.top_terms_per_class(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line_id" in plan and ", 20), REPARTITION_BY_NUM" in plan
