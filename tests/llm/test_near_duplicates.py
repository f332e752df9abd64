"""Test near-duplicate clustering against brute-force pairwise alignment."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crescendo.llm import alignment
from crescendo.llm.components import connected_components
from crescendo.llm.near_duplicates import (
    NearDuplicateOptions,
    drop_near_duplicates,
    near_duplicate_classes,
)
from crescendo.llm.order_minhash import shingles, compute_sketch
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    ordered,
    generate_text,
    table,
    split_words,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_symbol in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    sequences = [
        list(zip(*(split_words(text.lower())[offset:] for offset in range(5))))
        for text in texts
    ]
    clusters = dict(enumerate(range(len(texts))))
    for (i, left), (j, right) in combinations(enumerate(sequences), 2):
        max_length = max(len(left), len(right))
        if clusters[i] != clusters[j] and 2 * len(set(left) & set(right)) > len(
            set(left)
        ):
            if 5 * edit_distance(left, right) <= max_length:
                min_id, max_id = sorted((clusters[i], clusters[j]))
                clusters = {
                    doc_id: min_id if cluster_id == max_id else cluster_id
                    for doc_id, cluster_id in clusters.items()
                }
    return clusters


@pytest.mark.parametrize("step", [3, 512])
def test_banded_alignment_is_exact_within_band(monkeypatch, step):
    monkeypatch.setattr(alignment, "_COLUMNS_PER_STEP", step)
    sequences = st.lists(st.integers(0, 2), max_size=25)

    @given(sequences, sequences, st.integers(0, 25), st.sampled_from([0.3, 0.5, 0.8]))
    @settings(deadline=None, database=None, max_examples=500)
    def check_alignment(left, right, band, min_similarity):
        shorter, longer = sorted((left, right), key=len)
        exact = edit_distance(left, right)
        banded = alignment.banded_edit_distance(longer, shorter, band)
        assert banded == exact if exact <= band else banded >= exact
        expected = exact <= (1 - min_similarity) * len(longer) + 1e-9
        assert (
            alignment.are_similar(np.array(left), np.array(right), min_similarity)
            == expected
        )

    check_alignment()


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 150) for seed in range(8)]
    text = " ".join(parts)
    texts = [
        text,
        replace_words(text, [600]),
        " ".join(reversed(parts)),
        f"{parts[0]} " * 2,
        f"{parts[0]} " * 12,
    ]
    band_keys = compute_sketch(shingles(pa.array(texts), 5), bands=200, picks=4)
    assert (band_keys[0] == band_keys[1]).mean() > 0.9
    assert (band_keys[0] == band_keys[2]).mean() < 0.05 and (
        band_keys[3] == band_keys[4]
    ).mean() < 0.05


@pytest.mark.parametrize("block_shingles, broadcast_bytes", [(250_000, None), (150, 0)])
def test_clusters_match_brute_force(spark, limits, block_shingles, broadcast_bytes):
    limits(broadcast_bytes=broadcast_bytes)
    rng = random.Random(1)
    base_text = generate_text(1, 80)
    passage = generate_text(2, 50)
    texts = [passage + " " + generate_text(3, 30)]
    texts += [
        replace_words(base_text, rng.sample(range(80), rng.randint(1, 4)), f"v{i % 9}")
        for i in range(50)
    ]
    texts += [
        replace_words(generate_text(4, 80), range(0, 12 * step, 6)) for step in range(7)
    ]
    # Each pair shares a long passage with many texts, including the first, but has no near-duplicates outside the pair.
    texts += [
        f"{passage} {replace_words(generate_text(100 + i // 2, 25), [20], str(i))}"
        for i in range(40)
    ]
    texts += [
        base_text.upper(),
        base_text.replace(" ", "\n"),
        *(generate_text(seed, 60) for seed in range(200, 210)),
    ]
    options = NearDuplicateOptions(picks=2, block_shingles=block_shingles)
    actual = near_duplicate_classes(
        documents(spark, enumerate(texts)), options
    ).collect()
    expected = brute_force_clusters(texts)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.is_kept} == set(expected.values())
    assert all(
        row.class_size == list(expected.values()).count(row.class_id) for row in actual
    )


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    rows = make_edge_case_rows()
    long_duplicate = (9020, replace_words(rows[6][1], range(0, 40_000, 400)))
    null_id_duplicate = (None, "ONE")
    docs_df = documents(spark, [*rows, long_duplicate, null_id_duplicate])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert ordered(deduplicated_df.select("doc_id", "text").collect()) == ordered(
        set(rows) - set(rows[1:3])
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
        (501, None),
        (1, 0),
    ]
    components_df = connected_components(
        table(spark, edges, a=pa.int64(), b=pa.int64())
    ).rows
    assert dict(components_df.collect()) == dict.fromkeys(range(40), 0) | dict.fromkeys(
        [*range(100, 300), 999], 100
    )


def test_near_duplicates_are_not_rejoined_per_band_and_tile(spark, monkeypatch):
    texts = [
        replace_words(generate_text(1, 300), [position])
        for position in range(0, 300, 5)
    ]
    docs_df = documents(spark, enumerate(texts))
    row_counts, original_join = [], type(docs_df).join

    def join_spy(df, other, on=None, how=None):
        joined_df = original_join(df, other, on, how)
        if on in ("node", ["node"]) and how in (None, "inner"):
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(docs_df), "join", join_spy)
    assert {row.class_id for row in near_duplicate_classes(docs_df).collect()} == {0}
    assert max(row_counts) < 8 * len(texts)
