"""Read the results and predictions of previous modelling runs from run folders or consolidated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode

from crescendo.sources import storage
from crescendo.sources.feeds import (
    CSV_READ_OPTIONS,
    cast_to_schema,
    find_table,
    read_path,
)
from crescendo.sources.schemas import SAVED_PREDICTIONS, SAVED_RESULTS

RESULTS_FILE = "results.json"
PREDICTIONS_FILE = "predictions.csv"

# Glob for folders one or two levels deep, excluding backup folders, which start with an underscore.
_MODEL_FOLDERS = "{[!_]*,[!_]*/[!_]*}"


def read_results(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``run_name`` and ``results_json`` of every run at ``location``.

    The location is either a folder with a ``saved_results`` table or a folder to search recursively for runs.
    """
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"No results at {location}")
    table_path = find_table(spark, location, SAVED_RESULTS)
    if table_path:
        return read_path(spark, table_path)
    documents = spark.read.text(
        location, wholetext=True, pathGlobFilter=RESULTS_FILE, recursiveFileLookup=True
    )
    return documents.select(
        _extract_path_segment(r"/([^/]+)/[^/]+$").alias("run_name"),
        col("value").alias("results_json"),
    )


def read_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Read all saved test predictions at ``location``, with their ``run_name`` and ``model``.

    The location is a folder with a ``saved_predictions`` table, a single run folder, or a folder of run folders.
    """
    table_path = find_table(spark, location, SAVED_PREDICTIONS)
    if table_path:
        return read_path(spark, table_path)
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"No predictions at {location}")
    predictions = spark.read.options(**CSV_READ_OPTIONS).csv(
        storage.join_path(location, _MODEL_FOLDERS, PREDICTIONS_FILE)
    )
    suffix_pattern = rf"/{PREDICTIONS_FILE}(?:/[^/]+)?$"
    run_name = _extract_path_segment(rf"/([^/]+)/[^/]+{suffix_pattern}")
    model = _extract_path_segment(rf"/([^/]+){suffix_pattern}")
    return cast_to_schema(
        predictions.select(
            run_name.alias("run_name"),
            model.alias("model"),
            "artist_id",
            "week",
            "y_true",
            "y_pred",
        )
    )


def _extract_path_segment(pattern: str) -> Column:
    """Extract and decode a folder name from each row's source file path. Paths are URIs, so ``+`` is not a space."""
    encoded_segment = regexp_extract("_metadata.file_path", pattern, 1)
    return url_decode(replace(encoded_segment, lit("+"), lit("%2B")))
