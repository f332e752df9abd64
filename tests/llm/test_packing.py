"""Test that sequence packing round-trips token IDs exactly and uses a near-minimal number of sequences."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crescendo.llm import queries
from crescendo.llm.packing import pack_documents, build_training_sequences
from crescendo.llm.packing_plan import (
    pack_best_fit_decreasing,
    split_into_linear_groups,
    plan_packing,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    ordered,
    generate_text,
    load_tokenizer,
    vocabulary_path,
)


def brute_force_packing(rows, capacity: int) -> list[tuple]:
    pieces, tokenizer = [], load_tokenizer()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def assert_contiguous(pieces, capacity: int) -> None:
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence in groupby(sorted_pieces, lambda row: row.sequence_id):
        next_offset = 0
        for piece in sequence:
            assert piece.offset == next_offset
            next_offset += piece.length
        assert next_offset <= capacity


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 10**11), min_size=1, max_size=40),
    st.integers(1, 12),
)
@settings(deadline=None, database=None)
def test_plan_assigns_every_piece_once_within_capacity(counts, num_groups):
    assigned_counts = Counter()
    for run in plan_packing(np.array([0, *counts]), num_groups, 1 / 8):
        assert run.count > 0 and 0 < sum(
            length * copies for length, copies in run.slots
        ) <= len(counts)
        for length, copies in run.slots:
            assigned_counts[length] += run.count * copies
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_plan_outperforms_best_fit_on_adversarial_input():
    histogram = np.bincount(
        [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120, minlength=101
    )
    assert sum(run.count for run in pack_best_fit_decreasing([], histogram)) > 100
    assert sum(run.count for run in plan_packing(histogram, 8, 1 / 8)) == 90


def test_linear_groups_have_equal_piece_counts():
    groups = split_into_linear_groups(np.arange(12, 0, -1), np.full(12, 5), 3)
    assert [group.tolist() for group in groups] == [
        [12, 11, 10, 9],
        [8, 7, 6, 5],
        [4, 3, 2, 1],
    ]


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_packed_sequences_round_trip_every_document(spark, limits, broadcast_bytes):
    limits(broadcast_bytes=broadcast_bytes)
    boundary_rows = [(length, " a" * length) for length in (62, 63, 64, 127, 128)]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        *((doc_id, generate_text(doc_id, doc_id % 45)) for doc_id in range(200, 500)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary_path(), capacity=64, groups=16
    )
    pieces = packed_df.collect()
    assert ordered((*row[:4], bytes(row.ids)) for row in pieces) == ordered(
        brute_force_packing(rows, 64)
    )
    assert_contiguous(pieces, 64)
    sequences = {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in pieces
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_job_padding_overhead_is_below_one_percent(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in brute_force_packing(rows, 1024)
    ]
    assert ordered(row[:5] for row in pieces) == ordered(expected)
    assert_contiguous(pieces, 1024)
    assert 1024 * len({row.sequence_id for row in pieces}) < 1.01 * sum(
        row.length for row in pieces
    )
