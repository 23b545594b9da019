"""Model search and term contributions of the spam filter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import spam_filter as S
from tablelearn.plans import spam_search as M
from tests.conftest import read_beside


def test_grids_reject_parameters_that_a_model_lacks():
    assert [c.parameters for c in M.model_grid("bayes", {"smoothing": (1, 2)})] == [{"smoothing": 1}, {"smoothing": 2}]
    with pytest.raises(ValueError, match="bayes has no parameter reg_param"):
        M.model_grid("bayes", {"reg_param": (0.1,)})
    with pytest.raises(ValueError, match="smoothing"):
        M.model_grid("svm", {"reg_param": (0.1,), "smoothing": (1.0,)})


def test_ties_between_models():
    found = [
        (M.Candidate("svm", {"reg_param": 0.1}), 1000, 0.9), (M.Candidate("logistic", {"reg_param": 0.05}), 1000, 0.9),
        (M.Candidate("logistic", {"reg_param": 0.1}), 1000, 0.9), (M.Candidate("bayes", {"smoothing": 9.0}), 5000, 0.9),
        (M.Candidate("bayes", {"smoothing": 9.0}), 1000, 0.8),
    ]
    assert M.best_model(found) == found[2]


def test_search_over_all_candidates(spark, sf001):
    rows = M.spam_filter_model_search(spark, sf001).collect()
    assert len({(r.model, r.num_features, r.param) for r in rows}) == len(rows) == 45
    (best,) = [r for r in rows if r.is_best]
    order = [(-r.validation_auc, r.num_features, r.model, -r.param) for r in rows]
    assert min(order) == (-best.validation_auc, best.num_features, best.model, -best.param)
    assert best.validation_auc > 0.95 and best.test_accuracy > 0.9
    assert all(r.test_accuracy is None for r in rows if not r.is_best)


def test_contributions_add_up_to_the_verdicts(spark, sf001):
    table = M.spam_term_contributions(spark, sf001)
    prior = read_beside(spark, table, "report").first().prior_log_odds
    sums = table.groupBy("line_id").agg(F.sum("contribution").alias("s"), F.countDistinct("term").alias("d"), F.count("term").alias("n"))
    sums = {r.line_id: r for r in sums.collect()}
    assert all(r.d == r.n for r in sums.values())
    for r in S.spam_filter_naive_bayes(spark, sf001).collect():
        odds = prior + (sums[r.line_id].s if r.line_id in sums else 0.0)
        assert abs(odds) < 1e-6 or (odds > 0) == (r.predicted == "spam")


def test_terms_of_one_bucket_keep_their_rows(spark):
    lines = spark.createDataFrame([(1, "spam", ["a", "b", "a", ""]), (2, "spam", [])], "line_id long, category string, filtered array<string>")
    weights = spark.createDataFrame([(0, 0.5)], "bucket int, weight double")
    found = {(r.line_id, r.term): (r.occurrences, r.contribution) for r in M.term_contributions(lines, weights, 1).collect()}
    assert found == {(1, "a"): (2, 1.0), (1, "b"): (1, 0.5), (1, ""): (1, 0.5)}
