"""Jobs for feature engineering on the panel and model-independent feature analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crescendo.models.base import SEED
from crescendo.operators.correlation import (
    SCATTER_POINTS,
    contributions,
    draw_train_rows,
    feature_pairs,
    scatter_points,
    trend_lines,
)
from crescendo.operators.features import (
    CUMULATIVE_OPTIONS,
    GROWTH_OPTIONS,
    FeatureOptions,
    derive_features,
    select_features,
    with_momentum,
)
from crescendo.operators.profile import summarise
from crescendo.operators.series import Series
from crescendo.operators.splits import build_fold_report
from crescendo.operators.training import LABEL, TrainingSet
from crescendo.operators.vectors import unpack_features
from crescendo.plans.panel import load_panel, export_panel
from crescendo.plans.streams import ROW_ID_COLUMNS
from crescendo.sources import storage
from crescendo.sources.sinks import (
    records_to_dataframe,
    write_csv,
    write_json_document,
    write_records_csv,
)

TARGET_MODES = {
    "growth": GROWTH_OPTIONS,
    "cumulative": CUMULATIVE_OPTIONS,
    "tickets": FeatureOptions(target_col="st_num_tickets"),
}

FEATURE_NAMES_FILE = "feature_names.json"
SCATTER_FILE = "feature_scatter_points.csv"
CONTRIBUTIONS_FILE = "feature_contributions.csv"
CONTRIBUTION_SCHEMA = "feature string, correlation double, abs_correlation double, contribution_type string, rank int, in_top_15 boolean"
TREND_SCHEMA = "feature string, rank int, correlation double, slope double, intercept double, x_min double, x_max double"


def build_feature_table(
    spark: SparkSession, data_dir: str, options: FeatureOptions
) -> DataFrame:
    """Return the target and features for each panel row, plus the target measure's momentum for inspection."""
    panel = load_panel(spark, data_dir)
    selection = select_features(panel, options)
    features_df = derive_features(
        with_momentum(panel, options.target_col, f"{options.target_col}_"), selection
    )
    return features_df.selectExpr(
        *ROW_ID_COLUMNS,
        *selection.columns,
        *features_df.drop(*panel.short.columns, *selection.columns).columns,
    )


def export_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: FeatureOptions = GROWTH_OPTIONS,
) -> DataFrame:
    """Write the panel and the selected feature names, and return the panel with target and feature columns."""
    output_path = storage.output_folder(spark, output_dir, "features")
    panel = Series.numbered(export_panel(spark, data_dir, output_path), ["artist_id"])
    selection = select_features(panel, options)
    write_json_document(
        spark, storage.join_path(output_path, FEATURE_NAMES_FILE), selection.features
    )
    return derive_features(panel, selection)


def build_growth_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly stream growth target and its 74 features for each panel row."""
    return build_feature_table(spark, data_dir, GROWTH_OPTIONS)


def build_cumulative_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's next cumulative stream total and the 71 features free of target leakage."""
    return build_feature_table(spark, data_dir, CUMULATIVE_OPTIONS)


def load_training(
    spark: SparkSession, data_dir: str, options: FeatureOptions = GROWTH_OPTIONS
) -> TrainingSet:
    """Build a training set from the feeds: complete rows with a log-transformed label, split chronologically."""
    panel = load_panel(spark, data_dir)
    selection = select_features(panel, options)
    return TrainingSet.prepare(
        derive_features(panel, selection), selection.target, selection.features
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete rows for growth models, with time ordinal, split, log-transformed label and scaled features."""
    training_set = load_training(spark, data_dir)
    scaled_df = training_set.with_ordinal(
        training_set.scaling.apply(unpack_features(training_set.rows))
    )
    return scaled_df.selectExpr(
        *ROW_ID_COLUMNS, "ordinal", "split", f"{LABEL} AS label", *training_set.features
    )


def feature_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the features selected for each target mode, with missing value counts and percentages."""
    panel = load_panel(spark, data_dir)
    selections = {
        mode: select_features(panel, options) for mode, options in TARGET_MODES.items()
    }
    features = sorted(
        {feature for selection in selections.values() for feature in selection.features}
    )
    summary = summarise(derive_features(panel, *selections.values()), features)
    return records_to_dataframe(
        spark,
        (
            {
                "mode": mode,
                "feature": feature,
                "position": position,
                "n_missing": summary.missing[feature],
                "missing_pct": summary.missing_pct(feature),
            }
            for mode, selection in selections.items()
            for position, feature in enumerate(selection.features, start=1)
        ),
        "mode string, feature string, position int, n_missing bigint, missing_pct double",
    )


def split_and_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and week range of each split and cross-validation fold, to verify chronological order."""
    training_set = load_training(spark, data_dir)
    return build_fold_report(training_set.rows, training_set.split)


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_POINTS, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of training rows for scatter plots, with their time ordinals."""
    training_set = load_training(spark, data_dir)
    sample_df = training_set.with_ordinal(
        draw_train_rows(training_set, size, seed)
    ).orderBy("draw")
    return sample_df.selectExpr("draw", *ROW_ID_COLUMNS, "ordinal", f"{LABEL} AS label")


def feature_scatter_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = SCATTER_POINTS,
    seed: int = SEED,
) -> DataFrame:
    """Return scatter plot points and trend lines for the six most correlated features, and write them as CSV."""
    points_df = storage.checkpoint(
        scatter_points(load_training(spark, data_dir), seed, size)
    )
    write_csv(
        points_df,
        storage.join_path(
            storage.output_folder(spark, output_dir, "scatter"),
            "analysis",
            SCATTER_FILE,
        ),
    )
    return points_df


def feature_contributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all features ranked by correlation with the growth label, and write the ranking as CSV."""
    ranked_features = contributions(load_training(spark, data_dir).train)
    output_path = storage.output_folder(spark, output_dir, "contributions")
    write_records_csv(
        spark,
        storage.join_path(output_path, CONTRIBUTIONS_FILE),
        CONTRIBUTION_SCHEMA,
        ranked_features,
    )
    return records_to_dataframe(spark, ranked_features, CONTRIBUTION_SCHEMA)


def feature_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of the growth label on each of the six most correlated features."""
    return records_to_dataframe(
        spark, trend_lines(load_training(spark, data_dir).train), TREND_SCHEMA
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations on the training split to identify redundant features."""
    pairs = feature_pairs(load_training(spark, data_dir).train)
    return records_to_dataframe(
        spark, pairs, "feature_a string, feature_b string, correlation double"
    )
