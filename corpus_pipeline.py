"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

A stage takes the session, the input documents and the data directory, which contains ``labels`` and ``benchmark``.
All stages except the last preserve the input columns. Null text is treated as empty, null ids and duplicate rows get
no special handling, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from crescendo.llm.decontamination import drop_contaminated
from crescendo.llm.frames import materialize_to_parquet, unique_column_name
from crescendo.llm.near_duplicates import drop_near_duplicates
from crescendo.llm.packing import pack_documents
from crescendo.llm.queries import with_piece_checksums, read_table, train_toxicity_model
from crescendo.llm.secret_scan import redact_secrets
from crescendo.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop any document it flags. Texts with no words are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per cluster. Empty texts are one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    if "n_chars" not in docs.columns:
        return redacted_df.drop(original_length_col)
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces, including token ids, into 1,024-token sequences."""
    return with_piece_checksums(pack_documents(docs), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
