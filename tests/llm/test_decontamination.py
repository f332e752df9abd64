"""Test benchmark leak detection against a brute-force comparison of every window with every benchmark item."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from crescendo.llm import queries
from crescendo.llm.decontamination import (
    LeakOptions,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tests.compare import physical_plan
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    ordered,
    generate_text,
    table,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(500 + item_id, size))
    for item_id, size in enumerate([5, 14, 30, 30, 60])
]


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def max_cosine_similarity(text: str | None, item: str) -> float:
    def build_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[offset:] for offset in range(5))))

    def squared_norm(shingles: set[tuple[str, ...]]) -> int:
        return sum(len("".join(shingle)) ** 2 for shingle in shingles)

    words = extract_normalized_words(text)
    size = len(extract_normalized_words(item))
    item_shingles = build_shingles(extract_normalized_words(item))
    windows = [
        build_shingles(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    ]
    return max(
        squared_norm(window & item_shingles)
        / (squared_norm(window) * squared_norm(item_shingles) or 1) ** 0.5
        for window in windows
    )


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize(
    "skip_hopeless, broadcast_bytes", [(True, None), (True, 0), (False, None)]
)
def test_find_leaks_matches_brute_force(spark, limits, skip_hopeless, broadcast_bytes):
    limits(broadcast_bytes=broadcast_bytes)
    short = BENCHMARK_ITEMS[1][1]
    medium = BENCHMARK_ITEMS[2][1]
    long = BENCHMARK_ITEMS[4][1]
    texts = [
        f"{generate_text(item_id, 30)} {item} {generate_text(-item_id - 9, 9)}"
        for item_id, item in BENCHMARK_ITEMS
    ]
    texts += [
        short,
        f"{medium.upper().replace(' ', ', ')}!\n{short} {generate_text(7, 5)} {short}",
        replace_words(long, [30]),
    ]
    texts += [" ".join(long.split()[:count]) for count in (56, 20)] + [
        replace_words(medium, [8, 16, 24]),
        generate_text(8, 90),
        None,
    ]
    options = LeakOptions(skip_hopeless=skip_hopeless)
    results = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, BENCHMARK_ITEMS), options
    ).collect()
    similarities = {
        (doc_id, item_id): max_cosine_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    }
    actual = {(row.doc_id, leak.item_id): leak for row in results for leak in row.leaks}
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    assert {pair: leak.similarity for pair, leak in actual.items()} == pytest.approx(
        expected
    )
    assert (actual[2, 2].start, actual[2, 2].end) == (30, 60) and len(expected) == 10
    assert all(row.contaminated == bool(row.leaks) for row in results) and len(
        results
    ) == len(texts)


@pytest.mark.parametrize("radius, blocks", [(3, 4), (17, 6)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = (
        rng.sample(range(64), radius + extra_bits)
        for extra_bits in (0, 1)
        for _ in items
    )
    probes = {
        item ^ sum(1 << bit for bit in bits) for item, bits in zip(items * 2, bit_flips)
    }
    expected = [
        (a - 2**63, b - 2**63)
        for a in probes
        for b in items
        if (a ^ b).bit_count() <= radius
    ]
    windows_df = table(
        spark,
        [(9, value - 2**63) for value in probes],
        size=pa.int32(),
        fingerprint=pa.int64(),
    )
    items_df = table(
        spark,
        [(9, value - 2**63) for value in items],
        size=pa.int32(),
        item_fingerprint=pa.int64(),
    )
    actual = join_within_hamming_radius(windows_df, items_df, radius, blocks).select(
        "fingerprint", "item_fingerprint"
    )
    assert ordered(actual.collect()) == ordered(expected)


def test_keeps_edge_case_rows_and_drops_long_document_with_trailing_leak(spark):
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[1][1]),
        *[(1, f"{generate_text(1, 30_000)} {BENCHMARK_ITEMS[2][1]}")] * 2,
    ]
    df = documents(
        spark, [*make_edge_case_rows(), (1, "same id, other text"), *contaminated_rows]
    )
    edge_case_items = [
        *BENCHMARK_ITEMS,
        *BENCHMARK_ITEMS,
        (7, None),
        (8, ""),
        (9, "one"),
        (None, generate_text(9, 9)),
    ]
    clean_df = drop_contaminated(df, benchmark(spark, edge_case_items))
    assert clean_df.columns == df.columns and "Python" not in physical_plan(clean_df)
    assert ordered(clean_df.select("doc_id", "text").collect()) == ordered(
        [*make_edge_case_rows(), (1, "same id, other text")]
    )


def test_empty_tables(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert ordered(
        find_leaks(
            documents(spark, [BENCHMARK_ITEMS[2]]), benchmark(spark, [])
        ).collect()
    ) == [(2, False, [])]


def test_benchmark_leaks_flags_documents_with_exact_matches(spark, data_dir):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = queries.read_table(spark, data_dir, table_name).collect()
        return {
            row[0]: f" {' '.join(extract_normalized_words(row.text))} " for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged = queries.benchmark_leaks(spark, data_dir).where("contaminated").collect()
    assert (
        expected_ids
        and {row.doc_id for row in flagged if row.similarity == 1} == expected_ids
    )


def make_text_with_many_matches() -> str:
    """Build a long text with so many matching windows that copying its words for each would exhaust memory."""
    return f"{generate_text(1, 800)} {BENCHMARK_ITEMS[2][1]} " * 200


def test_drops_long_document_with_many_matches_without_exhausting_memory(spark):
    df = documents(
        spark, [(1, make_text_with_many_matches()), (2, generate_text(2, 50))]
    )
    assert [
        row.doc_id
        for row in drop_contaminated(df, benchmark(spark, BENCHMARK_ITEMS)).collect()
    ] == [2]


def test_reports_first_match_regardless_of_offset_or_match_count(spark):
    rows = [
        (start, f"{generate_text(start, start)} {BENCHMARK_ITEMS[2][1]}")
        for start in (0, 40, 63, 64, 65, 127, 128)
    ]
    results = find_leaks(
        documents(spark, [*rows, (800, make_text_with_many_matches())]),
        benchmark(spark, BENCHMARK_ITEMS),
    ).collect()
    assert len(results) == 8
    assert all(row.leaks == [(1.0, 2, row.doc_id, row.doc_id + 30)] for row in results)
