"""Tests for toxicity scoring: normalized distributions, held-out accuracy and edge cases. The insults are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from crescendo.llm import queries
from crescendo.llm.batches import utf8_bytes, hash_words
from crescendo.llm.kneser_ney import KneserNeyPair
from crescendo.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    ordered,
    generate_text,
    table,
)


def example(doc_id: int) -> str:
    """Generate a document's text. Every fourth contains toxic unigrams or a toxic bigram of otherwise benign words."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(40, 200)).split()
    toxic_terms = ["Grelk!", "snorf,", "“blarg”"] if doc_id % 8 else ["get lost"] * 3
    for term in (toxic_terms if doc_id % 4 == 0 else ["get", "lost"] * 3) * (
        1 + len(words) // 100
    ):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_probabilities_sum_to_one_for_every_context():
    texts_by_class = [
        [example(doc_id) for doc_id in range(400) if (doc_id % 4 == 0) == toxic]
        for toxic in (False, True)
    ]
    model = KneserNeyPair.fit(
        [hash_words(utf8_bytes(pa.array(texts))) for texts in texts_by_class]
    )
    contexts, words = np.divmod(model.pairs.to_numpy(), len(model.vocabulary) + 2)
    assert len(contexts)
    for context in (*contexts, 0, len(model.vocabulary) + 1):
        log_probs = model.backoff_logs[:, [context]] + model.word_logs
        log_probs[:, words[contexts == context]] = model.pair_logs[
            :, contexts == context
        ]
        np.testing.assert_allclose(np.exp(log_probs).sum(axis=1), 1)


def test_classifies_unseen_and_edge_case_documents(spark):
    rows = [
        *((doc_id, example(doc_id)) for doc_id in range(800)),
        *make_edge_case_rows(),
    ]
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)),
        (0, 1),
        (1, None),
        (None, 1),
        (7777, 1),
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(docs_df, labels(spark, label_rows))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert ordered([row.doc_id] for row in scored_rows) == ordered(
        [doc_id] for doc_id, _ in rows
    )
    scores_by_id = {row.doc_id: row.score for row in scored_rows}
    assert (
        np.mean(
            [
                (scores_by_id[doc_id] >= 0.5) == (doc_id % 4 == 0)
                for doc_id in range(600, 800)
            ]
        )
        >= 0.97
    )
    assert [scores_by_id[doc_id] for doc_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ] and 0 < scores_by_id[9006] < 0.5
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.score < 0.5 for row in scored_rows
    )


def test_detects_unseen_inflections_of_toxic_stem(spark):
    def make_inflected_text(doc_id: int) -> str:
        stem = "snorfl" if doc_id % 4 == 0 else "mellow"
        return " ".join(
            f"{generate_text(3 * doc_id + i, 20)} {stem}{doc_id}x{i}" for i in range(3)
        )

    docs_df = documents(
        spark, [(doc_id, make_inflected_text(doc_id)) for doc_id in range(300)]
    )
    model = fit_toxicity(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]),
    )
    assert {
        row.doc_id
        for row in score_toxicity(docs_df, model).where("score >= 0.5").collect()
    } == {*range(0, 300, 4)}


def test_scores_are_zero_when_a_training_class_is_missing(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs_df, labels(spark, [(1, 1)]))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0, 0]
    empty_df = documents(spark, [])
    assert (
        score_toxicity(empty_df, fit_toxicity(empty_df, labels(spark, []))).collect()
        == []
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    labels_by_id = dict(labels_df.select("doc_id", "toxic").collect())
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels_by_id
    ]
    assert (
        np.mean([row.predicted == labels_by_id[row.doc_id] for row in held_out_rows])
        > 0.95
    )

    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in labels_by_id.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert ordered(queries.toxicity_scores(spark, str(tmp_path)).collect()) == ordered(
        scored_rows
    )
