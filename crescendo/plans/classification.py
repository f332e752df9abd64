"""Classification jobs for the weekly direction of artist streams and the audience credibility of accounts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, lower

from crescendo.models import create_model
from crescendo.models.classifiers import Classifier, Logistic
from crescendo.operators.features import (
    GROWTH_OPTIONS,
    derive_features,
    select_features,
)
from crescendo.operators.training import LABEL, TrainingExamples, TrainingSet
from crescendo.plans.panel import load_panel
from crescendo.plans.regression import METRICS_FILE, MODEL_FOLDER
from crescendo.session import run_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_table
from crescendo.sources.schemas import ACCOUNTS, AUDIENCE_QUALITY
from crescendo.sources.sinks import records_to_dataframe, write_json_document

log = logging.getLogger(__name__)

CREDIBILITY_FEATURES = ("engagement_rate", *AUDIENCE_QUALITY)

# Maps each score type to its output column, the decision threshold for the positive class (streams increase), and
# the default score used when the training set has no positive examples.
_POSITIVE_CLASS_SCORES = {
    "probability": ("p_up", 0.5, 0.0),
    "margin": ("margin", 0.0, -1.0),
}


def direction_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether an artist's weekly streams increase, with probabilities from a random forest."""
    return classify_direction(spark, data_dir, "random_forest", output_dir)


def direction_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether an artist's weekly streams increase, with probabilities from gradient-boosted trees."""
    return classify_direction(spark, data_dir, "gradient_boosting", output_dir)


def direction_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether an artist's weekly streams increase, with margins from a linear support vector machine."""
    return classify_direction(spark, data_dir, "svm", output_dir)


def classify_direction(
    spark: SparkSession, data_dir: str, classifier: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the named classifier on stream direction, save it with its test metrics, and score every prepared row."""
    model = create_model(classifier)
    if not isinstance(model, Classifier):
        raise ValueError(f"{classifier} is not a classifier")
    panel = load_panel(spark, data_dir)
    selection = select_features(panel, GROWTH_OPTIONS)
    features_df = derive_features(panel, selection).withColumn(
        "rises", col(selection.target) > 0
    )
    training_set = TrainingSet.prepare(
        features_df, "rises", selection.features, outlier_method="none", n_folds=0
    )
    score_column, threshold, default_score = _POSITIVE_CLASS_SCORES[model.score]
    if training_set.split.n_train:
        _save_with_metrics(
            model.fit(training_set.train),
            training_set.rows.where("split = 'test'"),
            output_dir,
        )
        scored_df = model.predict(training_set.rows).withColumn(
            score_column, coalesce(col(model.score)[1.0], lit(default_score))
        )
    else:
        scored_df = training_set.rows.withColumn(
            score_column, lit(default_score)
        ).limit(0)
    return scored_df.selectExpr(
        "artist_id",
        "seq",
        "split",
        f"int({LABEL}) AS y_true",
        f"int({score_column} > {threshold}) AS y_pred",
        score_column,
    )


def classify_credibility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an audience credibility classifier on labelled accounts and predict class probabilities per account."""
    accounts_df = read_table(spark, data_dir, ACCOUNTS).dropna(
        subset=CREDIBILITY_FEATURES
    )
    accounts_df = accounts_df.select(
        "account_id", *CREDIBILITY_FEATURES, lower("credibility_class").alias(LABEL)
    )
    examples = TrainingExamples(
        accounts_df.where(isnotnull(LABEL)), CREDIBILITY_FEATURES
    )
    model = Logistic()
    if not examples.n or len(model.fit(examples).classes) < 2:
        return records_to_dataframe(
            spark,
            [],
            "account_id bigint, class_name string, probability double, is_predicted boolean, is_label boolean",
        )
    _save_with_metrics(model, examples.rows, output_dir)
    probabilities_df = model.predict(accounts_df).select(
        "account_id", LABEL, "y_pred", explode("probability")
    )
    return probabilities_df.selectExpr(
        "account_id",
        "key AS class_name",
        "value AS probability",
        "key = y_pred AS is_predicted",
        f"key = {LABEL} AS is_label",
    )


def _save_with_metrics(
    model: Classifier, eval_df: DataFrame, output_dir: str | None
) -> None:
    spark = eval_df.sparkSession
    output_path = storage.output_folder(spark, output_dir, model.name)
    metrics, _ = run_concurrently(
        lambda: model.evaluate(eval_df).first().asDict(),
        lambda: model.save(spark, storage.join_path(output_path, MODEL_FOLDER)),
    )
    write_json_document(spark, storage.join_path(output_path, METRICS_FILE), metrics)
    log.info("%s: %s", model.name, metrics)
