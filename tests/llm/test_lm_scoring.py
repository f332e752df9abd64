"""Test the attention model against numerical gradients and per-token scoring, and the baseline against word counts."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from crescendo.llm import attention, batches, lm_scoring, queries, subwords
from crescendo.llm.attention import Network, NetworkShape
from crescendo.llm.batches import RaggedArray
from crescendo.llm.language_model import LanguageModel
from crescendo.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    ordered,
    load_tokenizer,
    vocabulary_path,
    split_words,
)

TINY_SHAPE = NetworkShape(inputs=9, classes=4, window=4, width=3, hidden=5)


def assert_matches_baseline(scored_rows, rows, is_held_out) -> None:
    def tokenize(text: str | None) -> list[str | None]:
        return [
            *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
            None,
        ]

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    assert len(scored_rows) == len(expected)
    for actual_row, expected_row in zip(
        ordered(row[:6] for row in scored_rows), ordered(expected)
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-9
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.6, len(TINY_SHAPE.initial_weights(0)))
    windows = rng.integers(9, size=(6, 4))
    targets = rng.integers(4, size=(6, 4))
    mask = rng.random((6, 4)) < 0.8

    def compute_loss(params: np.ndarray) -> float:
        return (
            -Network(TINY_SHAPE, params)
            .log_probabilities(windows, targets)[mask]
            .mean()
        )

    numerical_grad = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        Network(TINY_SHAPE, weights).gradient(windows, targets, mask),
        numerical_grad,
        atol=1e-7,
    )


def test_buffers_are_reused_across_batches():
    shape = NetworkShape()
    rng = np.random.default_rng(0)
    windows = rng.integers(shape.inputs, size=(256, 16))
    targets = rng.integers(shape.classes, size=(256, 16))
    network = Network(shape, shape.initial_weights(0))
    for step in (
        lambda: network.learn(windows, targets, targets > 0, 0.01),
        lambda: network.log_probabilities(windows, targets),
    ):
        step()
        tracemalloc.start()
        step()
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < targets.size * shape.classes * network.weights.itemsize / 2


@pytest.mark.parametrize("width", [3, 6])
def test_chunked_batch_matches_per_window_results(width, monkeypatch):
    shape = NetworkShape(inputs=9, classes=4, window=4, width=width, hidden=5)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.6, len(shape.initial_weights(0)))
    windows = rng.integers(9, size=(6, 4))
    targets = rng.integers(4, size=(6, 4))
    mask = rng.random((6, 4)) < 0.8

    def score_per_window(params: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                Network(shape, params).log_probabilities(windows[[i]], targets[[i]])
                for i in range(6)
            ]
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_grad = [
        (score_per_window(weights - step) - score_per_window(weights + step))[
            mask
        ].mean()
        / 2e-6
        for step in steps
    ]
    for chunk_targets in (8, 16):
        monkeypatch.setattr(attention, "_CHUNK_TARGETS", chunk_targets)
        network = Network(shape, weights)
        np.testing.assert_allclose(
            network.gradient(windows, targets, mask), numerical_grad, atol=1e-7
        )
        np.testing.assert_allclose(
            network.log_probabilities(windows, targets),
            score_per_window(weights),
            rtol=1e-12,
        )


def test_overlapping_windows_score_each_token_once_given_its_prefix():
    model = LanguageModel.untrained(np.arange(12.0) ** 2, TINY_SHAPE)
    ids = np.random.default_rng(1).integers(12, size=9)
    prefixes = [ids[:length] for length in range(len(ids) + 1)]
    prefix_scores = model.log10_probabilities(
        RaggedArray.of_sizes(np.concatenate(prefixes), np.arange(len(prefixes)))
    )
    for prefix, score in zip(prefixes, prefix_scores):
        continuations = RaggedArray.of_sizes(
            np.ravel([[*prefix, token] for token in range(12)]),
            np.full(12, len(prefix) + 1),
        )
        assert (
            10 ** (model.log10_probabilities(continuations) - score)
        ).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("spread", [0.5, 3.0])
def test_sliding_and_separate_windows_match_reference_including_clipped_logits(
    spread, monkeypatch
):
    monkeypatch.setattr(attention, "_CHUNK_TARGETS", 16)
    rng = np.random.default_rng(2)
    weights = rng.normal(0, spread, len(TINY_SHAPE.initial_weights(0)))
    inputs = rng.integers(9, size=44)
    targets = rng.integers(4, size=(21, 2))
    windows = np.lib.stride_tricks.sliding_window_view(inputs, 4)[::2]
    params = TINY_SHAPE.views(weights)

    def softmax(logits: np.ndarray, mask=True) -> np.ndarray:
        exp_logits = np.exp(logits.clip(-50 * np.log(2), 50 * np.log(2))) * mask
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    embeddings = params.embedding[windows]
    distance = np.subtract.outer(range(4), range(4))
    query, key, value = (embeddings @ projection for projection in params.projections)
    hidden_states = (
        embeddings
        + softmax(query @ key.mT + params.distance_bias[distance], distance >= 0)
        @ value
    )
    probs = softmax(np.maximum(hidden_states @ params.expand, 0) @ params.output)[:, 2:]
    expected = np.log(np.take_along_axis(probs, targets[..., None], axis=2)[..., 0])
    network = Network(TINY_SHAPE, weights)
    np.testing.assert_allclose(
        network.log_probabilities(windows, targets), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        network.sliding_log_probabilities(inputs, targets), expected, atol=1e-10
    )


def test_task_hashes_each_distinct_word_once_without_parsing_vocabulary(monkeypatch):
    encoder = subwords.SubwordEncoder(Path(vocabulary_path()).read_text())
    hash_counts = []
    span_hashes = batches.span_hashes

    def span_hashes_spy(
        text: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> RaggedArray:
        hash_counts.append(len(starts))
        return span_hashes(text, starts, ends)

    monkeypatch.setattr(batches, "span_hashes", span_hashes_spy)
    monkeypatch.delattr(subwords, "json")
    batch = pa.record_batch(
        {
            "doc_id": [1, 2],
            "held_out": [False, True],
            "text": ["Go " + "up\n\nDOWN " * 500, ""],
        }
    )
    empty_array = np.zeros(0, np.int64)
    (encoded,) = lm_scoring._encode_batches([batch], encoder, empty_array, empty_array)
    assert sum(hash_counts) == 3 and encoded["n_words"].to_pylist() == [1001, 0]
    expected = (
        load_tokenizer().encode("go" + " up down" * 500, add_special_tokens=False).ids
    )
    assert RaggedArray.from_binary(encoded["ids"], "<u4").values.tolist() == [
        *expected,
        encoder.size,
        encoder.size,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "texts",
    [
        [None, " \n"],
        [" A\xa0 \xa0b\t\tc\u3000 a\xa0\r\n", "\0 c \x1c", "", "c\uffff  c"],
    ],
)
def test_whitespace_is_normalized_for_each_tokenizer(spark, name, texts):
    rows = list(enumerate(texts))
    tokenizer = load_tokenizer(name)
    scored_rows = score_documents(
        documents(spark, rows, 1), lit(False), vocabulary_path(name), common_words=2
    ).collect()
    assert_matches_baseline(scored_rows, rows, lambda doc_id: False)
    normalized_texts = [" ".join(split_words(text)).lower() for text in texts]
    expected = [
        len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        for text in normalized_texts
    ]
    assert [row.n_subwords for row in sorted(scored_rows)] == expected


def test_model_learns_word_order_and_baseline_counts_are_exact(spark):
    rng = random.Random(0)
    sentences = [
        "The cat sat on the mat",
        "a dog ran in the park",
        "we like to read old books",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(sentences, k=400))) for doc_id in range(1, 200)
    ]
    shuffled_words = rng.sample(rows[9][1].split(), len(rows[9][1].split()))
    rows += [(500, " ".join(shuffled_words)), *make_edge_case_rows()]
    scored_rows = score_documents(
        documents(spark, rows, 2), col("doc_id") % 10 == 0, common_words=10
    ).collect()
    assert_matches_baseline(
        scored_rows, rows, lambda doc_id: doc_id is not None and doc_id % 10 == 0
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert (
        rows_by_id[10].score > 0.5 * rows_by_id[10].base_score
        and rows_by_id[500].score < 3 * rows_by_id[10].score
    )
    assert (
        all(-np.inf < row.score < 0 for row in scored_rows)
        and rows_by_id[9000].n_subwords == 1
    )


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "some words"), (2, None)]
    scored_rows = score_documents(documents(spark, rows), lit(True)).collect()
    assert_matches_baseline(scored_rows, rows, lambda doc_id: True)
    assert all(-np.inf < row.score < 0 for row in scored_rows)
    assert score_documents(documents(spark, []), lit(False)).collect() == []


def test_job_holds_out_one_seventh_of_documents(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    scored_rows = queries.language_model_scores(spark, data_dir).collect()
    assert_matches_baseline(
        scored_rows, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
