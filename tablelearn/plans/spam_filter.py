"""Spam filter jobs: hashed TF-IDF features and a linear SVM, logistic regression or
multinomial naive Bayes, fitted on the training files and applied to the testing files.

The fitted chain is an MLlib ``PipelineModel``: punctuation deletion, tokens, stop words,
``HashingTF``, ``IDF``, label indexing, the classifier and label decoding, so it can be
saved, reloaded and applied to new text (in batch or in a stream) as one unit.  Features
of the training lines are computed once and cached for the classifier's iterations.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import evaluation as E
from tablelearn.operators import text as T
from tablelearn.operators.sampling import keyed_split_flag
from tablelearn.plans.text_report import corpus, stop_list
from tablelearn.workspace import dealt_by_key, fit_partitions, new_work_dir, write_and_read, write_report

log = logging.getLogger("tablelearn.spam_filter")

# Parameters of the spam filter: 13,000 hash buckets, IDF minimum document frequency 5,
# 10 iterations and regularisation 0.1 for the linear models, smoothing 1.0 for Bayes.
NUM_FEATURES = 13000
MIN_DOC_FREQ = 5
MAX_ITER = 10
REG_PARAM = 0.1
SMOOTHING = 1.0

# Tuning grid: bucket counts and regularisation for logistic regression.
GRID_NUM_FEATURES = (1000, 5000, 9000, 13000, 17000)
GRID_REG_PARAM = (0.1, 0.05, 0.01)

POSITIVE = "spam"


def classifier(kind: str, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER, smoothing: float = SMOOTHING):
    """The estimator of one model kind: ``svm``, ``logistic`` or ``bayes``."""
    if kind == "svm":
        return LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    if kind == "bayes":
        return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    raise ValueError(f"unknown classifier {kind!r}; expected svm, logistic or bayes")


def fit_features(
    training: DataFrame,
    stop_words: list[str],
    num_features: int = NUM_FEATURES,
    min_doc_freq: int = MIN_DOC_FREQ,
    keep: tuple[str, ...] = (),
) -> tuple[PipelineModel, DataFrame]:
    """Fits the feature chain on training lines with one pass over their text.

    Text is cleaned, tokenised, filtered and hashed once into cached term counts; IDF
    (buckets in fewer than ``min_doc_freq`` lines weigh 0) and the label index (most
    frequent category = 0) are fitted from that cache.  Returns the fitted chain, which
    maps ``sentence`` to ``features`` and ``category`` to ``label``, and the cached
    training rows ``keep + features, label``, which the caller unpersists.
    """
    text = PipelineModel(
        stages=T.feature_stages(stop_words) + [HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features)]
    )
    carried = list(dict.fromkeys([*keep, "category"]))
    tf = text.transform(training).select(*carried, "tf").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq).fit(tf)
        labels = StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="error"
        ).fit(tf)
        feats = labels.transform(idf.transform(tf)).select(*keep, "features", "label")
        feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
        feats.count()
    finally:
        tf.unpersist()
    return PipelineModel(stages=list(text.stages) + [idf, labels]), feats


def _labels(features_model: PipelineModel) -> list[str]:
    return list(features_model.stages[-1].labels)


def fit_spam_filter(
    training: DataFrame,
    stop_words: list[str],
    kind: str = "svm",
    num_features: int = NUM_FEATURES,
    reg_param: float = REG_PARAM,
) -> PipelineModel:
    """Fits features and classifier on training lines; returns the whole chain.

    The chain maps ``sentence`` to ``predicted`` (a category name).  Training features are
    computed in one pass over the text and cached while the classifier iterates.
    """
    features_model, feats = fit_features(training, stop_words, num_features)
    try:
        model = classifier(kind, reg_param).fit(feats)
    finally:
        feats.unpersist()
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=_labels(features_model))
    return PipelineModel(stages=list(features_model.stages) + [model, decode])


def classify(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Applies a fitted chain; ``category`` may be absent (label indexing is skipped then)."""
    if "category" not in lines.columns:
        stages = [s for s in model.stages if not isinstance(s, StringIndexerModel)]
        model = PipelineModel(stages=stages)
    return model.transform(lines)


@dataclass
class SplitCorpus:
    training: DataFrame
    testing: DataFrame
    stop_words: list[str] = field(default_factory=list)


def split_corpus(spark: SparkSession, data_dir: str) -> SplitCorpus:
    """Training lines dealt for fitting, and testing lines as they are read."""
    docs = corpus(spark, data_dir)
    training = docs.filter(~F.col("is_test"))
    return SplitCorpus(
        training=dealt_by_key(training, "line_id", fit_partitions(training.count())),
        testing=docs.filter(F.col("is_test")),
        stop_words=stop_list(spark, data_dir),
    )


def _predict_testing(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    parts = split_corpus(spark, data_dir)
    model = fit_spam_filter(parts.training, parts.stop_words, kind)
    out = classify(model, parts.testing).select("line_id", "category", "predicted")
    work = new_work_dir(spark, f"spam_filter_{kind}")
    result = write_and_read(out, f"{work}/predictions")
    write_report(spark, f"{work}/report", test_accuracy=E.accuracy(result, "category", "predicted"), test_lines=result.count())
    return result


def spam_filter_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM spam filter: predicted category of every testing line."""
    return _predict_testing(spark, data_dir, "svm")


def spam_filter_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression spam filter: predicted category of every testing line."""
    return _predict_testing(spark, data_dir, "logistic")


def spam_filter_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes spam filter: predicted category of every testing line."""
    return _predict_testing(spark, data_dir, "bayes")


def _spam_score(labels: list[str]):
    """Score for spam from ``rawPrediction``: raw[spam] - raw[other].

    For the linear models this is a multiple of the margin; for Bayes it is the log-odds
    of spam (its raw values are per-class log-likelihoods).
    """
    pos = labels.index(POSITIVE) if POSITIVE in labels else 1
    raw = vector_to_array("rawPrediction")
    return F.element_at(raw, pos + 1) - F.element_at(raw, 2 - pos)


def _score(model, test: DataFrame, labels: list[str]) -> DataFrame:
    """Test rows with ``predicted`` (category name), spam ``score`` and 0/1 ``is_spam``."""
    return (
        model.transform(test)
        .withColumn("predicted", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1))
        .withColumn("score", _spam_score(labels))
        .withColumn("is_spam", (F.col("category") == POSITIVE).cast("double"))
    )


def spam_filter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers on the same features: confusion counts, accuracy and AUC."""
    parts = split_corpus(spark, data_dir)
    features_model, train = fit_features(parts.training, parts.stop_words, keep=("line_id", "category"))
    labels = _labels(features_model)
    keep = ["line_id", "category", "features", "label"]
    test = features_model.transform(parts.testing).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for kind in ("svm", "logistic", "bayes"):
            scored = _score(classifier(kind).fit(train), test, labels)
            counts = E.confusion(scored, "category", "predicted", POSITIVE)
            total = sum(counts.values())
            acc = (counts["tp"] + counts["tn"]) / total if total else 0.0
            auc = E.roc_auc(scored, "is_spam", "score")
            rows.append((kind, counts["tp"], counts["fp"], counts["tn"], counts["fn"], acc, auc))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(
        rows, "model string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, auc double"
    )


def _test_scores(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Every testing line scored by each of the three classifiers, written once.

    ``model, line_id, category, predicted, is_spam, score``; the classifiers share one fit
    of the features, and their scored lines are written under a fresh folder of ``job``.
    """
    parts = split_corpus(spark, data_dir)
    features_model, train = fit_features(parts.training, parts.stop_words, keep=("line_id", "category"))
    labels = _labels(features_model)
    test = features_model.transform(parts.testing).select("line_id", "category", "features", "label")
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    work = new_work_dir(spark, job)
    try:
        for kind in ("svm", "logistic", "bayes"):
            scored = _score(classifier(kind).fit(train), test, labels)
            scored.select("line_id", "category", "predicted", "is_spam", "score").write.mode("overwrite").parquet(
                f"{work}/scores/model={kind}"
            )
    finally:
        train.unpersist()
        test.unpersist()
    return spark.read.parquet(f"{work}/scores")


def spam_filter_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC curve of each of the three classifiers on the testing lines.

    One row per model and distinct spam score: true and false positives, and their
    rates, when lines scoring at least that much are called spam.  The curve is a
    distributed prefix sum over the written scores.
    """
    scores = _test_scores(spark, data_dir, "spam_filter_roc_points")
    return E.roc_points(scores, "is_spam", "score", by=["model"]).select(
        "model", "threshold", "true_positives", "false_positives", "tpr", "fpr"
    )


def spam_filter_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The testing lines each classifier gets wrong, with their text and spam score.

    For error analysis: which messages are missed (spam called ham) or wrongly flagged,
    and by how much.  Ordered by nothing; one row per model and misclassified line.
    """
    scores = _test_scores(spark, data_dir, "spam_filter_misclassified")
    wrong = scores.filter(F.col("predicted") != F.col("category"))
    text = corpus(spark, data_dir).filter(F.col("is_test")).select("line_id", "sentence")
    return wrong.join(text, "line_id").select("model", "line_id", "category", "predicted", "score", "sentence")


def spam_filter_tuned(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Grid search over bucket count and regularisation for logistic regression.

    Training lines are split once by a seeded hash of line_id (80% fit, 20% validation).
    Tokens are computed once; each bucket count fits its own hashing and IDF on the fit
    part; every candidate is scored by validation ROC AUC of its raw score.  The best
    (ties to fewer buckets, then larger regularisation) is refitted on all training lines
    and scored on the testing lines.
    """
    parts = split_corpus(spark, data_dir)
    tokens = T.filter_tokens(parts.training, parts.stop_words).withColumn(
        "is_validation", keyed_split_flag(["line_id"], 0.2, seed)
    )
    tokens = tokens.select("line_id", "category", "filtered", "is_validation").persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        fit_part = tokens.filter(~F.col("is_validation"))
        valid_part = tokens.filter(F.col("is_validation"))
        for num_features in GRID_NUM_FEATURES:
            featurize = Pipeline(
                stages=[
                    HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features),
                    IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ),
                    StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc"),
                ]
            ).fit(fit_part)
            fit_feats = featurize.transform(fit_part).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
            valid_feats = featurize.transform(valid_part).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for reg in GRID_REG_PARAM:
                    model = classifier("logistic", reg).fit(fit_feats)
                    scored = model.transform(valid_feats).withColumn(
                        "score", F.element_at(vector_to_array("rawPrediction"), 2)
                    )
                    results.append((num_features, reg, E.roc_auc(scored, "label", "score")))
            finally:
                fit_feats.unpersist()
                valid_feats.unpersist()
    finally:
        tokens.unpersist()
    best = sorted(results, key=lambda r: (-r[2], r[0], -r[1]))[0]
    model = fit_spam_filter(parts.training, parts.stop_words, "logistic", best[0], best[1])
    test_acc = E.accuracy(classify(model, parts.testing), "category", "predicted")
    log.info("spam filter tuning: best %s, test accuracy %.4f", best, test_acc)
    rows = [
        (nf, reg, auc, (nf, reg) == best[:2], test_acc if (nf, reg) == best[:2] else None)
        for nf, reg, auc in results
    ]
    return spark.createDataFrame(
        rows, "num_features int, reg_param double, validation_auc double, is_best boolean, test_accuracy double"
    )


def save_spam_filter(model: PipelineModel, path: str) -> None:
    """Saves the whole fitted chain, cleaning stage and stop list included."""
    model.write().overwrite().save(path)


def load_spam_filter(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classify_with_saved_model(spark: SparkSession, model_path: str, data_dir: str) -> DataFrame:
    """Loads a saved chain and classifies the testing lines; needs no training data or stop list."""
    testing = corpus(spark, data_dir).filter(F.col("is_test")).select("line_id", "sentence")
    return classify(load_spam_filter(model_path), testing).select("line_id", "predicted")


def classifier_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves the SVM chain, reloads it in a new session and compares predictions."""
    parts = split_corpus(spark, data_dir)
    model = fit_spam_filter(parts.training, parts.stop_words, "svm")
    work = new_work_dir(spark, "spam_filter_model")
    save_spam_filter(model, f"{work}/model")
    original = classify(model, parts.testing).select("line_id", "category", "predicted")
    original = write_and_read(original, f"{work}/predicted")

    reloaded = classify_with_saved_model(spark.newSession(), f"{work}/model", data_dir)
    reloaded = write_and_read(reloaded.withColumnRenamed("predicted", "predicted_reloaded"), f"{work}/reloaded")
    return original.join(reloaded, "line_id").select("line_id", "category", "predicted", "predicted_reloaded")
