"""Key columns and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from crescendo.sources.storage import output_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Return a 128-bit content hash, so that duplicate texts are processed once and IDs need not be unique."""
    return substring(unhex(sha2(sanitize_text(), 256)), 1, 16).alias("text_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Take a deterministic uniform sample: the ``size`` rows with the smallest 64-bit ``hash_col``, in hash order.

    Hashes far too large to qualify are filtered out first. Otherwise every partition would send ``size`` rows to a
    single task.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates = (
        df.where(hash_col < int(2**64 * fraction) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(hash_col).limit(size)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    A default batch of 10,000 texts needs off-heap buffers several times its size in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 << 20))


def materialize_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back.

    For wide rows this is cheaper than a checkpoint: it is smaller, and later reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = output_folder(spark, None, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each enclosed action completes. Intended for actions that persist their result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
