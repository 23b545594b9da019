"""Model search for the spam filter, and an account of its verdicts term by term.

The search compares the three kinds of classifier on one split of the training lines.  Each
kind has its own grid, which only takes parameters that the kind has.  Spam is always the
positive class, however frequent, and empty tokens are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import product
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import evaluation as E
from tablelearn.operators import text as T
from tablelearn.operators.sampling import keyed_split_flag
from tablelearn.plans.spam_filter import GRID_NUM_FEATURES, MIN_DOC_FREQ, POSITIVE, classifier, fit_features, split_corpus
from tablelearn.workspace import new_work_dir, write_and_read, write_report

#: The parameter that each kind of classifier is tuned by, and its candidates.
MODEL_GRIDS = {
    "svm": {"reg_param": (0.1, 0.05, 0.01)},
    "logistic": {"reg_param": (0.1, 0.05, 0.01)},
    "bayes": {"smoothing": (0.5, 1.0, 2.0)},
}
_PARAMETERS = {"svm": {"reg_param", "max_iter"}, "logistic": {"reg_param", "max_iter"}, "bayes": {"smoothing"}}

SEARCH_SCHEMA = (
    "model string, num_features int, param double, validation_auc double, is_best boolean, test_accuracy double"
)


class Candidate(NamedTuple):
    model: str
    parameters: dict[str, float]

    def estimator(self):
        return classifier(self.model, **self.parameters)


def model_grid(model: str, values: Mapping[str, Iterable[float]]) -> list[Candidate]:
    """Every combination of parameter values for one kind of classifier.

    Fails for a parameter that the classifier lacks, which would otherwise be tuned without effect.
    """
    unknown = set(values) - _PARAMETERS[model]
    if unknown:
        raise ValueError(f"{model} has no parameter {', '.join(sorted(unknown))}")
    return [Candidate(model, dict(zip(values, chosen, strict=True))) for chosen in product(*values.values())]


def _features(num_features: int) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ),
        ]
    )


def spam_scores(model, lines: DataFrame) -> DataFrame:
    """Lines with ``score``: how much more the model thinks of spam than of the other class."""
    raw = vector_to_array("rawPrediction")
    return model.transform(lines).withColumn("score", F.element_at(raw, 2) - F.element_at(raw, 1))


def search_models(tokens: DataFrame, candidates: list[Candidate], feature_counts: Iterable[int], seed: int = 1) -> list[tuple]:
    """Validation AUC of every candidate with every number of hash buckets.

    ``tokens`` has line_id, filtered and label (1 for spam).  About a fifth of the lines, the same
    for all candidates, validates; document frequencies and models come from the rest.
    """
    flagged = tokens.withColumn("is_validation", keyed_split_flag(["line_id"], 0.2, seed))
    fit_part, valid_part = flagged.where("not is_validation"), flagged.where("is_validation")
    found = []
    for num_features in feature_counts:
        features = _features(num_features).fit(fit_part)
        fit_rows, valid_rows = (
            features.transform(part).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
            for part in (fit_part, valid_part)
        )
        for candidate in candidates:
            scored = spam_scores(candidate.estimator().fit(fit_rows), valid_rows)
            found.append((candidate, num_features, E.roc_auc(scored, "label", "score")))
        fit_rows.unpersist()
        valid_rows.unpersist()
    return found


def best_model(found: list[tuple]) -> tuple:
    """The highest AUC; ties go to fewer buckets, then the model by name, then larger parameters."""
    return min(found, key=lambda f: (-f[2], f[1], f[0].model, [-v for v in f[0].parameters.values()]))


def spam_filter_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tunes all three classifiers on one validation split, refits the best and tests it.

    One row per candidate.  The winner is refitted on all training lines and classifies the
    testing lines; ``test_accuracy`` is null for all others.
    """
    parts = split_corpus(spark, data_dir)

    def prepared(lines: DataFrame) -> DataFrame:
        tokens = T.filter_tokens(lines, parts.stop_words)
        label = (F.col("category") == POSITIVE).cast("double").alias("label")
        return tokens.select("line_id", F.array_remove("filtered", "").alias("filtered"), label)

    training = prepared(parts.training).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates = [c for model, values in MODEL_GRIDS.items() for c in model_grid(model, values)]
        found = search_models(training, candidates, GRID_NUM_FEATURES)
        best = best_model(found)
        features = _features(best[1]).fit(training)
        model = best[0].estimator().fit(features.transform(training).select("features", "label"))
    finally:
        training.unpersist()
    tested = PipelineModel(stages=[features, model]).transform(prepared(parts.testing))
    accuracy = E.accuracy(tested, "label", "prediction")
    rows = [
        (c.model, buckets, *c.parameters.values(), auc, (c, buckets, auc) == best, accuracy if (c, buckets, auc) == best else None)
        for c, buckets, auc in found
    ]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def term_contributions(lines: DataFrame, weights: DataFrame, num_features: int) -> DataFrame:
    """How far each distinct term of a line pushes it towards spam.

    ``lines`` has line_id, category and filtered; ``weights`` has bucket and weight, what one
    occurrence in that hash bucket adds to the log-odds.  Terms that share a bucket keep rows of
    their own; lines without tokens have none.
    """
    terms = lines.select("line_id", "category", F.explode("filtered").alias("term"))
    counted = terms.groupBy("line_id", "category", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    keep = ("line_id", "category", "term", "occurrences")
    hashed = T.hashed_counts(counted.withColumn("alone", F.array("term")), "alone", num_features, keep)
    # One row per bucket, a fixed number.
    return hashed.join(F.broadcast(weights), "bucket").select(*keep, (F.col("occurrences") * F.col("weight")).alias("contribution"))


def bayes_weights(features: PipelineModel, model) -> tuple[list[tuple[int, float]], float]:
    """Weight of every hash bucket in the log-odds of spam, and the log-odds of a line without terms."""
    idf, labels = features.stages[-2].idf.toArray(), features.stages[-1].labels
    spam = labels.index(POSITIVE)
    theta, prior = model.theta.toArray(), model.pi.toArray()
    weights = idf * (theta[spam] - theta[1 - spam])
    return list(enumerate(weights.tolist())), float(prior[spam] - prior[1 - spam])


def spam_term_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explains the Bayes filter's verdict on every testing line by the terms of the line.

    A line is called spam when the contributions of its terms and the prior log-odds, which are
    written beside the result, add up to more than 0.
    """
    parts = split_corpus(spark, data_dir)
    features, rows = fit_features(parts.training, parts.stop_words)
    try:
        weights, prior = bayes_weights(features, classifier("bayes").fit(rows))
    finally:
        rows.unpersist()
    lines = T.filter_tokens(parts.testing, parts.stop_words)
    table = spark.createDataFrame(weights, "bucket int, weight double")
    work = new_work_dir(spark, "spam_term_contributions")
    write_report(spark, f"{work}/report", prior_log_odds=prior)
    return write_and_read(term_contributions(lines, table, len(weights)), f"{work}/contributions")
