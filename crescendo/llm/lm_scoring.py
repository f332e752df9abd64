"""Score documents with a self-attention language model and a unigram baseline."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from crescendo.llm import batches as arrays
from crescendo.llm.attention import NetworkShape
from crescendo.llm.batches import RaggedArray
from crescendo.llm.frames import (
    document_id,
    releasing_shuffles,
    materialize_to_parquet,
    sanitize_text,
)
from crescendo.llm.language_model import LanguageModel, train_language_model
from crescendo.llm.subwords import (
    BATCH_BYTES,
    SplitTexts,
    SubwordEncoder,
    read_vocabulary,
)
from crescendo.sources.storage import checkpoint

_DOCUMENT_TOTALS_SCHEMA = (
    "doc_id long, held_out boolean, n_words long, n_common long, common_logs double"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    shape: NetworkShape = NetworkShape(),
    common_words: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score the full text of every document.

    Each text is tokenized into ASCII-lowercased words plus an end token. Returns one row per input row with doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under an add-one
    smoothed unigram model), score (log10 probability of the subwords and end token under the model) and n_subwords.

    Words are counted by 64-bit hash. Up to ``common_words`` of the most frequent are looked up map-side. The rest are
    rare enough to be joined to their counts without skew, so the vocabulary size is unbounded.

    A null or empty text consists of only the end token. Duplicate rows are each counted, and rows with a null id are
    scored normally. With no training rows, the baseline score is 0 and the model is untrained. Empty input produces
    empty output, and other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = SubwordEncoder(read_vocabulary(spark, vocabulary_path))
    texts_df = documents.select(
        document_id(), coalesce(held_out, lit(False)).alias("held_out"), sanitize_text()
    )
    train_df = texts_df.where("NOT held_out")
    with releasing_shuffles(spark):
        counts_df = train_df.select("text").mapInArrow(
            _count_words, "word long, count long"
        )
        counts_df = checkpoint(
            counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
    n_train_docs = train_df.count()
    bucket_stats = sorted(
        counts_df.groupBy(_frequency_bucket())
        .agg(count("*"), F.sum("count"))
        .collect(),
        reverse=True,
    )
    n_distinct_words = sum(row[1] for row in bucket_stats)
    n_train_words = sum(row[2] for row in bucket_stats)
    frequent_words = _select_frequent_words(counts_df, bucket_stats, common_words)

    encode = partial(
        _encode_batches,
        encoder=encoder,
        words=frequent_words["word"].to_numpy(),
        counts=frequent_words["count"].to_numpy(),
    )
    encoded_df = texts_df.mapInArrow(
        encode, f"{_DOCUMENT_TOTALS_SCHEMA}, rare_words array<long>, ids binary"
    )
    encoded_df = materialize_to_parquet(
        encoded_df.withColumn("row", monotonically_increasing_id()), "subwords"
    )
    model = train_language_model(
        encoded_df.where("NOT held_out"), encoder.size + 1, shape, seed
    )

    rare_df = encoded_df.select("row", explode("rare_words").alias("word")).join(
        counts_df.hint("merge"), "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(F.log10(col("count") + 1)).alias("rare_logs")
    )
    scored_df = encoded_df.drop("rare_words").mapInArrow(
        partial(_score, model=model),
        f"{_DOCUMENT_TOTALS_SCHEMA}, row long, score double, n_subwords long",
    )
    n_tokens = col("n_words") + 1
    log_counts = (
        col("common_logs") + coalesce("rare_logs", lit(0.0)) + log10(n_train_docs + 1)
    )
    return scored_df.join(rare_df.hint("merge"), "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_common") + coalesce("n_rare", lit(0)) + min(n_train_docs, 1)).alias(
            "n_known"
        ),
        lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
        (
            log_counts
            - n_tokens
            * log10(
                n_train_words
                + n_train_docs
                + n_distinct_words
                + min(n_train_docs, 1)
                + 1
            )
        ).alias("base_score"),
        "score",
        "n_subwords",
    )


def _frequency_bucket() -> Column:
    """Bucket word counts on a log scale, with two buckets per power of two."""
    return floor(2 * log2("count"))


def _select_frequent_words(
    counts: DataFrame, bucket_stats: list[Row], limit: int
) -> pa.Table:
    """Collect at most ``limit`` of the most frequent words, taking only whole frequency buckets.

    ``bucket_stats`` lists each bucket and its number of distinct words, in descending frequency order.
    """
    top_buckets = [
        row[0]
        for row, total in zip(bucket_stats, np.cumsum([row[1] for row in bucket_stats]))
        if total <= limit
    ]
    return counts.where(_frequency_bucket().isin(top_buckets)).toArrow()


def _lowercase_bytes(batch: pa.RecordBatch) -> RaggedArray:
    return arrays.utf8_bytes(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 32 << 20):
        hashes = [
            arrays.hash_words(_lowercase_bytes(chunk)).values
            for chunk in arrays.split_batches([batch])
        ]
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": words, "count": counts})


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: SubwordEncoder,
    words: np.ndarray,
    counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    word_index = pd.Index(words)
    log_counts = np.append(np.log10(counts + 1), 0)
    for batch in arrays.split_batches(batches, BATCH_BYTES):
        normalized = pa.concat_arrays(
            [
                arrays.normalize_whitespace(_lowercase_bytes(chunk))
                for chunk in arrays.split_batches([batch])
            ]
        )
        texts = SplitTexts(arrays.utf8_bytes(normalized))
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            **_aggregate_word_scores(texts, word_index, log_counts),
        }
        yield pa.record_batch(
            {
                **columns,
                "ids": encoder.encode(texts, end_id=encoder.size).to_binary("<u4"),
            }
        )


def _aggregate_word_scores(
    texts: SplitTexts, word_index: pd.Index, log_counts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Sum each text's common-word log counts and list its rare words. Only distinct words are hashed and looked up."""
    distinct_words = arrays.hash_words(texts.distinct)
    hashes = distinct_words.values.view(np.int64)
    lookup_indices = word_index.get_indexer(hashes)
    words = texts.by_text(
        RaggedArray(np.arange(len(hashes), dtype=np.int32), distinct_words.bounds)
    )
    rare_words = words.where((lookup_indices < 0)[words.values])
    return {
        "n_words": words.sizes,
        "n_common": words.sizes - rare_words.sizes,
        "common_logs": words.sums(log_counts[lookup_indices][words.values]),
        "rare_words": RaggedArray(
            hashes[rare_words.values], rare_words.bounds
        ).to_arrow(),
    }


def _score(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 4 << 20, "ids"):
        ids = RaggedArray.from_binary(batch["ids"], "<u4")
        scored = batch.drop_columns("ids").append_column(
            "score", pa.array(model.log10_probabilities(ids))
        )
        yield scored.append_column("n_subwords", pa.array(ids.sizes))
