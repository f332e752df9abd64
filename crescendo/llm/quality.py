"""Filter low-quality documents with two hard rules, followed by an isolation forest over text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, floor, lit, xxhash64

from crescendo.llm import batches as arrays
from crescendo.llm.batches import RaggedArray
from crescendo.llm.frames import document_id, sample_by_hash, sanitize_text
from crescendo.llm.isolation_forest import IsolationForest
from crescendo.operators.skew import LookupTable
from crescendo.sources.storage import checkpoint

REPEAT_WIDTH = 5

# The ASCII characters that each statistic counts.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_exclamations": "!?",
    "n_non_letters": string.punctuation + string.digits,
}
WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_odd_words",
    "n_echoed_words",
    "n_repeat_words",
)
STATISTICS = (*WORD_COUNTS, *CHARACTER_COUNTS, "n_lines", "n_dup_lines")

# Isolation forest features. Ratios are smoothed and length is excluded, so short or long texts are not penalized.
# Repetition ratios have a floor because mild repetition is harmless but rare enough to look anomalous.
FEATURES = (
    "(word_chars + 250) / (n_words + 50)",
    "n_symbols / (n_words + 20)",
    "n_exclamations / (n_words + 20)",
    "n_capitals / (word_chars + 100)",
    "n_non_letters / (word_chars + 100)",
    "n_odd_words / (n_words + 20)",
    "n_echoed_words / (n_words + 20)",
    "greatest(n_dup_lines / (n_lines + 5), 0.2D)",
    "greatest(n_repeat_words / (n_words + 20), 0.1D)",
)

_SCORE_STEPS = 1000


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return doc_id and the full-text ``STATISTICS`` counts for each input row. All counts are 0 for null text.

    Words are delimited by ASCII whitespace, and word_chars is their total length in code points. n_odd_words counts
    words with no letter in their last two characters, n_echoed_words counts words equal to the previous word, and
    n_repeat_words counts words covered by a 5-gram that occurs more than once. Lines are split on line feeds, and
    blank lines are ignored. n_dup_lines counts lines equal to an earlier line.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    return documents.select(document_id(), sanitize_text()).mapInArrow(
        _compute_batch_statistics, schema
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    n_trees: int = 200,
    samples_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``compute_text_statistics`` columns plus base_failed, anomaly (0 to 1), threshold and kept.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    percent of its words are in repeated n-grams. Passing documents are kept if their anomaly score is below the
    threshold. Each tree is fitted on ``samples_per_tree`` passing documents, sampled uniformly from the whole corpus.
    The threshold minimizes misclassifications over all passing documents labeled in ``labels`` (doc_id, quality),
    where 0 is bad and 1 is good.

    Null and empty texts fail the base rules. Null labels are ignored and conflicting labels resolve to good. If no
    document is labeled bad, the forest rejects nothing. Identical texts get the same result, even with a null id.
    Empty input returns an empty DataFrame, and extra columns are ignored.
    """
    base_failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    stats_df = checkpoint(
        compute_text_statistics(documents).withColumn(
            "base_failed", expr(base_failed_sql)
        )
    )
    features = array(*map(expr, FEATURES))

    sample_hash = xxhash64(lit(seed), "doc_id", *STATISTICS)
    sample = (
        sample_by_hash(
            stats_df.where("NOT base_failed"), sample_hash, n_trees * samples_per_tree
        )
        .select(features)
        .toArrow()
    )
    forest = IsolationForest.fit(
        _to_feature_matrix(sample.column(0)), n_trees, samples_per_tree, seed
    )

    def score_anomalies(feature_vectors: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_to_feature_matrix(feature_vectors)))

    scored_df = checkpoint(
        stats_df.withColumn("anomaly", arrow_udf(score_anomalies, "double")(features))
    )
    threshold = calibrate_threshold(scored_df.where("NOT base_failed"), labels)
    should_keep = ~col("base_failed") & (col("anomaly") < threshold)
    return scored_df.withColumns({"threshold": lit(threshold), "kept": should_keep})


def calibrate_threshold(scored_df: DataFrame, labels: DataFrame) -> float:
    """Return the anomaly threshold, in steps of 0.001, that minimizes misclassifications.

    Scores at or above the threshold are rejected, and ties resolve to the middle candidate. Returns 1, which no
    score reaches, if no threshold does better than rejecting nothing.
    """
    valid_labels = labels.select(
        document_id(), col("quality").cast("int").alias("quality")
    ).where("quality IN (0, 1)")
    valid_labels = LookupTable(
        valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality")),
        ["doc_id"],
    )
    binned_df = valid_labels.join(
        scored_df.select("doc_id", floor(col("anomaly") * _SCORE_STEPS).alias("step"))
    )
    net_bad_counts = np.zeros(_SCORE_STEPS + 1, np.int64)
    for score_bin, net_count in (
        binned_df.groupBy("step").agg(expr("sum(1 - 2 * quality)")).collect()
    ):
        net_bad_counts[score_bin] = net_count
    gain = np.cumsum(net_bad_counts[::-1])[::-1]
    best_bins = np.flatnonzero(gain == gain.max())
    return (
        float(best_bins[len(best_bins) // 2] / _SCORE_STEPS) if gain.max() > 0 else 1.0
    )


def _to_feature_matrix(feature_vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return RaggedArray.from_arrow(feature_vectors).values.reshape(-1, len(FEATURES))


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    byte_masks = {
        name: np.isin(np.arange(256), list(chars.encode()))
        for name, chars in CHARACTER_COUNTS.items()
    }
    for batch in arrays.split_batches(batches):
        text = arrays.utf8_bytes(batch["text"])
        starts, ends = arrays.find_word_offsets(text)
        words = arrays.span_hashes(text, starts, ends)
        candidate_bytes = text.where(
            (text.values > 32)
            & (text.values < 128)
            & (text.values - np.uint8(ord("a")) > 25)
        )
        counts = {
            name: candidate_bytes.sums(mask[candidate_bytes.values])
            for name, mask in byte_masks.items()
        }
        continuation_bytes = text.where(text.values & 0xC0 == 0x80).sizes
        suffix_is_non_letter = byte_masks["n_non_letters"][
            text.values[[ends - 1, np.maximum(ends - 2, starts)]]
        ]
        counts |= {
            "n_words": words.sizes,
            "word_chars": words.sums(ends - starts) - continuation_bytes,
            "n_odd_words": words.sums(suffix_is_non_letter.all(axis=0)),
            "n_echoed_words": words.sums(
                ~arrays.is_run_start(words.values, words.rows())
            ),
            "n_repeat_words": _count_repeated_words(words),
            **_count_lines(text, starts),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **{name: counts[name] for name in STATISTICS}}
        )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    ngrams = arrays.hash_windows(words, REPEAT_WIDTH)
    repeat_starts = arrays.concat_ranges(words.bounds[:-1], ngrams.sizes)[
        arrays.is_duplicated(arrays.salt_by_row(ngrams))
    ]
    return words.sums(
        arrays.interval_mask(
            repeat_starts, repeat_starts + REPEAT_WIDTH, len(words.values)
        )
    )


def _count_lines(text: RaggedArray, word_starts: np.ndarray) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(text.values == ord("\n"))
    starts = np.sort(np.append(text.bounds[:-1], newlines + 1))
    ends = np.sort(np.append(text.bounds[1:], newlines))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    lines = arrays.span_hashes(text, starts[has_word], ends[has_word])
    is_duplicate = np.ones(len(lines.values), bool)
    is_duplicate[np.unique(arrays.salt_by_row(lines), return_index=True)[1]] = False
    return {"n_lines": lines.sizes, "n_dup_lines": lines.sums(is_duplicate)}
