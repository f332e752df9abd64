"""Test quality rule statistics against a pure Python reference, and the isolation forest on synthetic junk text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from crescendo.llm import queries
from crescendo.llm.isolation_forest import IsolationForest
from crescendo.llm.quality import calibrate_threshold, evaluate_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    ordered,
    generate_text,
    table,
    split_words,
)

BASELINE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_baseline(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_edge_case_statistics_and_no_anomaly_filtering_without_low_quality_labels(
    spark,
):
    boundary_text = (
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"
    )
    texts = [
        "a b\n\na b\n \n \na b \na b\r\na b",
        "x " * 12,
        "<#é> $%&|*",
        boundary_text,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 1)]
    verdicts_df = evaluate_quality(
        documents(spark, rows), labels(spark, [(4, 1), (4, 0), (None, 0), (1, None)])
    )
    assert ordered(verdicts_df.select(BASELINE_COLUMNS).collect()) == ordered(
        brute_force_baseline(*row) for row in rows
    )
    assert verdicts_df.where("kept = base_failed").count() == 0


def test_rejects_unlabeled_low_quality_text_and_keeps_prose_of_any_length(spark):
    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id, 30 + doc_id % 37 * 20).split()
        noisy_texts = [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
        return noisy_texts[doc_id % 3] if doc_id % 10 == 0 else " ".join(words)

    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(600)),
            (601, generate_text(0, 30_000)),
        ],
    )
    verdicts_df = evaluate_quality(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(300)]),
    )
    kept_by_id = dict(
        verdicts_df.where("doc_id >= 300").select("doc_id", "kept").collect()
    )
    assert (
        kept_by_id[601]
        and np.mean(
            [is_kept == (doc_id % 10 > 0) for doc_id, is_kept in kept_by_id.items()]
        )
        >= 0.97
    )


def test_threshold_is_midpoint_of_best_split(spark):
    scores_df = table(
        spark,
        enumerate([0.3, 0.4, 0.6, 0.7, 0.7, 0.9]),
        doc_id=pa.int64(),
        anomaly=pa.float64(),
    )
    assert (
        calibrate_threshold(scores_df, labels(spark, enumerate([1, 1, 0, 0, 0, 1])))
        == 0.501
    )


def test_outliers_have_high_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    inlier_score, outlier_score = IsolationForest.fit(points, 100, 256, seed=0).anomaly(
        np.array([[0.0, 0, 0], [5, 5, 5]])
    )
    assert inlier_score < 0.45 and outlier_score > 0.7
    assert IsolationForest.fit(np.ones((50, 3)), 5, 16, seed=0).anomaly(
        points[:1]
    ).round(9).tolist() == [0.5]


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, []), labels(spark, [])).collect() == []


def test_job_matches_baseline_statistics_and_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert ordered(verdicts_df.select(BASELINE_COLUMNS).collect()) == ordered(
        brute_force_baseline(*row) for row in rows
    )
    labeled_df = verdicts_df.where("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.97
