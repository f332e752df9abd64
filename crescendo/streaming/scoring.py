"""Score streaming feature rows and monitor error metrics as labels become available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from crescendo.functions.scores import regression_metrics
from crescendo.models import Model, load_model
from crescendo.plans.predictions import RUN_MODEL_KEYS
from crescendo.plans.streams import ROW_ID_COLUMNS
from crescendo.sources import storage
from crescendo.sources.feeds import cast_to_schema, read_stream
from crescendo.sources.schemas import SAVED_PREDICTIONS
from crescendo.streaming.live_table import LiveTable


class Predictions(LiveTable):
    """Append-only predictions, one per input row. Rows with missing features are kept with ``scored`` set to false."""

    keys = ()
    schema = "artist_id bigint, seq bigint, week string, scored boolean, y_pred double"

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self.model = model

    def changes(self, features: DataFrame) -> DataFrame:
        return self.model.predict(features).select(
            *ROW_ID_COLUMNS, isnotnull("y_pred").alias("scored"), "y_pred"
        )


class ErrorMonitor(LiveTable):
    """Running error metrics per run and model. The streaming state holds only a few aggregates for each."""

    keys = RUN_MODEL_KEYS
    bucket_by = "run_name"
    schema = "run_name string, model string, n bigint, n_skipped bigint, mae double, rmse double, r2 double"

    def changes(self, predictions: DataFrame) -> DataFrame:
        skipped_count = expr("count_if(y_true IS NULL OR y_pred IS NULL) AS n_skipped")
        return predictions.groupBy(*RUN_MODEL_KEYS).agg(
            skipped_count, *regression_metrics()
        )


def score_stream(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score feature rows streamed from the Parquet directory ``data_dir``, using the regressor in ``model_dir``."""
    features = cast_to_schema(
        spark.readStream.schema(spark.read.parquet(data_dir).schema).parquet(data_dir)
    )
    table = Predictions(
        spark,
        storage.output_folder(spark, output_dir, "predictions"),
        load_model(spark, model_dir),
    )
    return table.follow(features, every=every)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each model's error metrics as labeled predictions arrive."""
    table = ErrorMonitor(
        spark, storage.output_folder(spark, output_dir, "error_monitor")
    )
    return table.follow(read_stream(spark, data_dir, SAVED_PREDICTIONS), every=every)
