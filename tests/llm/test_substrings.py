"""Test substring deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import random
from itertools import groupby

import duckdb
import pyarrow as pa
import pytest

from crescendo.llm import queries, queries_sql
from crescendo.llm.substrings import deduplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    ordered,
    generate_text,
    split_words,
)


def brute_force_deduplicate(rows, width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            [(run[0], run[-1] + 1) for run in runs],
            kept_text,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, width: int, partitions: int) -> None:
    result_rows = deduplicate_substrings(
        documents(spark, rows, partitions), width
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.repeats)), row.kept_text) for row in result_rows
    ]
    assert ordered(actual) == ordered(brute_force_deduplicate(rows, width))


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_detects_duplicate_substrings_at_every_offset(spark, limits, broadcast_bytes):
    limits(broadcast_bytes=broadcast_bytes)
    texts = []
    for shift in range(120):
        passage = generate_text(shift, 19 + shift % 3)
        texts += [
            f"{generate_text(1000 + shift, shift % 10)} {passage}",
            f"{generate_text(2000 + shift, shift // 10)}\n{passage} end",
        ]
    texts += [
        f"{generate_text(seed, seed % 13)} {generate_text(777, 55)} {generate_text(seed + 500, 4)}"
        for seed in range(3000, 3080)
    ]
    texts += ["la " * 50, f"{generate_text(5000, 25)} " * 3]
    rows = [
        *zip(random.Random(0).sample(range(-100, 900), len(texts)), texts),
        *make_edge_case_rows(),
        (None, texts[2]),
    ]
    assert_matches_brute_force(spark, rows, width=20, partitions=8)


@pytest.mark.parametrize("width", [1, 7])
def test_small_vocabulary_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, width, partitions=4)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.REPEAT_REMOVALS))
    assert_same_rows(queries.repeat_removals(spark, data_dir), expected)
