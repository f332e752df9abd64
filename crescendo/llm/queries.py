"""Corpus jobs. Each runs one operator with its production settings over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from crescendo.llm.decontamination import find_leaks
from crescendo.llm.lm_scoring import score_documents
from crescendo.llm.near_duplicates import near_duplicate_classes
from crescendo.llm.packing import pack_documents
from crescendo.llm.quality import evaluate_quality
from crescendo.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from crescendo.llm.substrings import deduplicate_substrings
from crescendo.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from crescendo.llm.url_filter import classify_urls
from crescendo.sources.storage import join_path

# URL filter rules as (action, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, using the CRC-32 of doc_id as a string. Null ids match no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents using the labels in ``data_dir``, holding out one of five folds."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~in_fold(0, 5)),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity_model(documents, data_dir)).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "ordinary_log_likelihood",
        "toxic_log_likelihood",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, anomaly score and whether it passes the quality filter."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest match with its similarity."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match_exprs = [
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).similarity, 0) AS similarity",
    ]
    return leaks_df.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_items", *best_match_exprs
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return with_piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    )


def with_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the packed piece columns, replacing ids with their CRC-32 checksum and appending ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        *extra_cols,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a hash of the regex spans."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    pattern_spans_sql = f"filter(spans, span -> span.kind != '{RANDOM_KIND}')"
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_spans_sql, SECRET_PATTERNS),
        f"sha2({format_spans_sql(pattern_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql(RANDOM_KIND),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, also blocking aliases of blocked URLs."""
    rules = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(action, host, path)"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained with one of seven folds held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of the remaining text."""
    deduplicated_df = deduplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
