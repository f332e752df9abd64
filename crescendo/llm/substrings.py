"""Deduplicate repeated passages across a corpus, using fixed-size blocks as anchors.

1. Split each text into blocks of half a window, so every window contains a full block. Only the blocks are indexed.
2. Probe the index with every n-gram of that length. A duplicate always matches a block of its first occurrence.
3. Expand both sides of each match to all surrounding windows. Group the windows by fingerprint, keep the first
   occurrence, and merge the rest into maximal duplicate spans. Occurrences are never compared pairwise, so the cost
   per copy stays constant even for a passage shared by a third of the corpus.

Both shuffles carry arrays rather than one row per word, and hashes are deduplicated within each batch before matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, collect_list, lit, sort_array, xxhash64

from crescendo.llm import batches as arrays
from crescendo.llm.batches import RaggedArray
from crescendo.llm.frames import document_id, releasing_shuffles, sanitize_text
from crescendo.operators.skew import LookupTable, get_shuffle_partitions

_BATCH_BYTES = 4 << 20
_MAX_RANK = 2**63 - 1

# Roles of shuffled entries. _DECIDED entries were already resolved within their batch and skip matching.
_BLOCK, _PROBE, _DECIDED = range(3)

_ANCHOR_SCHEMA = (
    "shard int, role int, hash array<int>, version array<long>, position array<int>"
)
_WINDOW_SCHEMA = "shard int, role int, hash array<long>, tail array<int>, rank array<long>, version array<long>, position array<int>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, starts array<int>, ends array<int>, kept_text string"


def deduplicate_substrings(
    documents: DataFrame, width: int = 20, shard_bytes: int = 12 << 20
) -> DataFrame:
    """Remove every word in a window of ``width`` words whose word sequence also starts earlier in the corpus.

    Occurrences are ordered by doc_id, then by position, and windows are compared on the original input. Words are
    split on ASCII whitespace and compared without normalization. Returns one row per input row: doc_id, n_words,
    n_removed, repeats (the maximal removed spans as word offsets, end exclusive) and kept_text (the remaining words,
    joined by single spaces). Each task matches the hashes of about ``shard_bytes`` of text at a time.

    Null text has no words, and nothing is removed from a text shorter than a window. Null ids sort last. Different
    texts with the same id are ordered by hash. Rows with the same id and text count as one document and get the same
    result. Empty input returns an empty result, and other columns are ignored.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(document_id(), sanitize_text()).withColumns(
        {
            "rank": coalesce("doc_id", lit(_MAX_RANK)),
            "version": xxhash64("doc_id", "text"),
        }
    )
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    shards = max(get_shuffle_partitions(spark), -(-total_bytes // shard_bytes))
    block = (width + 1) // 2

    with releasing_shuffles(spark):
        anchors = texts.select("version", "text").mapInArrow(
            partial(_emit_anchors, block=block, shards=shards), _ANCHOR_SCHEMA
        )
        matches = _group_by_shard(anchors, shards).applyInArrow(
            _find_anchor_matches, "version long, position int"
        )
        candidate_spans = LookupTable(
            _merge_intervals(matches, ["version"], before=width - block, after=1),
            ["version"],
        )

        windows = candidate_spans.join(texts).mapInArrow(
            partial(_emit_candidate_windows, width=width, shards=shards), _WINDOW_SCHEMA
        )
        duplicates = _group_by_shard(windows, shards).applyInArrow(
            _find_duplicate_windows, "rank long, version long, position int"
        )
        duplicate_spans = LookupTable(
            _merge_intervals(duplicates, ["rank", "version"], before=0, after=width),
            ["rank", "version"],
        )

    deduplicated = duplicate_spans.join(texts, "left").mapInArrow(
        _remove_duplicate_spans, _RESULT_SCHEMA
    )
    spans_expr = "zip_with(starts, ends, (first, last) -> named_struct('start', first, 'end', last)) AS repeats"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", spans_expr, "kept_text"
    )


def _group_by_shard(packed_entries: DataFrame, shards: int) -> GroupedData:
    """Group with exactly one partition per shard; hash partitioning would distribute the shards unevenly."""
    return packed_entries.repartitionById(shards, "shard").groupBy("shard")


def _merge_intervals(
    positions: DataFrame, keys: list[str], before: int, after: int
) -> DataFrame:
    """Expand each document's positions to half-open intervals (starts, ends), merging overlapping or adjacent ones."""
    max_gap = before + after
    starts_expr = (
        f"filter(at, (place, i) -> i = 0 OR place - get(at, i - 1) > {max_gap})"
    )
    ends_expr = f"filter(at, (place, i) -> i = size(at) - 1 OR get(at, i + 1) - place > {max_gap})"
    return (
        positions.groupBy(*keys)
        .agg(sort_array(collect_list("position")).alias("at"))
        .selectExpr(
            *keys,
            f"transform({starts_expr}, place -> greatest(place - {before}, 0)) AS starts",
            f"transform({ends_expr}, place -> place + {after}) AS ends",
        )
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], block: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit blocks and probes by shard. 32-bit hashes suffice because a collision only adds candidate windows."""
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        ngrams = arrays.hash_windows(
            arrays.hash_words(arrays.utf8_bytes(batch["text"])), block
        )
        positions = ngrams.positions()
        order = np.argsort(ngrams.values)
        group_starts = np.flatnonzero(arrays.is_run_start(ngrams.values[order]))
        is_block = (
            RaggedArray(order, np.append(group_starts, len(order))).sums(
                positions[order] % block == 0
            )
            > 0
        )
        role = np.full(len(order), _DECIDED)
        role[order[group_starts]] = np.where(is_block, _BLOCK, _PROBE)
        # If a hash repeats within the batch, its representative occurrence is also a match.
        repeated_indices = order[
            group_starts[np.diff(group_starts, append=len(order)) > 1]
        ]
        indices = np.append(np.arange(len(order)), repeated_indices)
        role = np.append(role, np.full(len(repeated_indices), _DECIDED))
        hashes = ngrams.values[indices]
        versions = np.repeat(batch["version"].to_numpy(), ngrams.sizes)[indices]
        columns = {
            "hash": hashes.astype(np.int32),
            "version": versions,
            "position": positions[indices].astype(np.int32),
        }
        yield _pack_shard_entries(hashes, role, columns, shards)


def _find_anchor_matches(shard: pa.Table) -> pa.Table:
    """Return the positions of the blocks and probes in a shard that have a match."""
    role, entries = _unpack_shard_entries(shard)
    blocks = np.flatnonzero(role == _BLOCK)
    probes = np.flatnonzero(role == _PROBE)
    block_codes, unique_hashes = pd.factorize(entries["hash"][blocks])
    probe_codes = pd.Index(unique_hashes).get_indexer(entries["hash"][probes])
    hash_counts = np.bincount(np.append(block_codes, probe_codes[probe_codes >= 0]))
    is_match = role == _DECIDED
    is_match[blocks], is_match[probes] = hash_counts[block_codes] > 1, probe_codes >= 0
    return _distinct_positions(entries, np.flatnonzero(is_match), ["version"])


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit the windows around anchor matches with 96-bit fingerprints, sharded by the remaining hash bits."""
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        words = arrays.hash_words(arrays.utf8_bytes(batch["text"]))
        windows = arrays.hash_windows(words, width)
        candidates = np.flatnonzero(_span_mask(batch, windows))
        row_indices = windows.rows()[candidates]
        secondary_hashes = arrays.hash_windows(words, width, arrays.MIX_A).values[
            candidates
        ]
        columns = {
            "hash": windows.values[candidates].view(np.int64),
            "tail": secondary_hashes.astype(np.int32),
            "rank": batch["rank"].to_numpy()[row_indices],
            "version": batch["version"].to_numpy()[row_indices],
            "position": (candidates - windows.bounds[row_indices]).astype(np.int32),
        }
        duplicates, first_occurrences = _split_by_first_occurrence(
            columns, np.arange(len(candidates))
        )
        indices = np.append(np.sort(duplicates), np.sort(first_occurrences))
        role = np.repeat([_DECIDED, _PROBE], [len(duplicates), len(first_occurrences)])
        columns["hash"][duplicates] = columns["tail"][duplicates] = 0
        yield _pack_shard_entries(
            secondary_hashes[indices],
            role,
            {name: column[indices] for name, column in columns.items()},
            shards,
        )


def _find_duplicate_windows(shard: pa.Table) -> pa.Table:
    role, entries = _unpack_shard_entries(shard)
    duplicates, _ = _split_by_first_occurrence(entries, np.flatnonzero(role == _PROBE))
    return _distinct_positions(
        entries,
        np.append(duplicates, np.flatnonzero(role == _DECIDED)),
        ["rank", "version"],
    )


def _split_by_first_occurrence(
    windows: dict[str, np.ndarray], indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``indices`` into duplicates and first occurrences by fingerprint, counting each document position once."""
    keys = [
        windows[name][indices]
        for name in ("hash", "tail", "rank", "version", "position")
    ]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    is_first = arrays.is_run_start(*keys[:2])
    return (
        indices[order[arrays.is_run_start(*keys) & ~is_first]],
        indices[order[is_first]],
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        text = arrays.utf8_bytes(batch["text"])
        starts, ends = arrays.find_word_offsets(text)
        words = RaggedArray(starts, np.searchsorted(starts, text.bounds))
        is_duplicate = _span_mask(batch, words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.sizes,
                "n_removed": words.sums(is_duplicate),
                **{
                    name: RaggedArray.from_arrow(batch[name]).to_arrow()
                    for name in ("starts", "ends")
                },
                "kept_text": arrays.join_words(
                    text, starts[~is_duplicate], ends[~is_duplicate]
                ),
            }
        )


def _span_mask(batch: pa.RecordBatch, items: RaggedArray) -> np.ndarray:
    """Return a mask of the items that fall within their row's ``starts`` to ``ends`` intervals."""
    starts = RaggedArray.from_arrow(batch["starts"])
    ends = RaggedArray.from_arrow(batch["ends"])
    row_indices = starts.rows()
    offsets = [
        items.bounds[row_indices] + np.minimum(bound.values, items.sizes[row_indices])
        for bound in (starts, ends)
    ]
    return arrays.interval_mask(*offsets, len(items.values))


def _pack_shard_entries(
    hashes: np.ndarray, role: np.ndarray, columns: dict[str, np.ndarray], shards: int
) -> pa.RecordBatch:
    """Pack entries into one row of arrays per shard and role. _DECIDED entries are sharded by document to avoid skew."""
    shard_keys = np.where(
        role == _DECIDED, columns["version"].view(np.uint64), hashes
    ) >> np.uint64(32)
    group_ids = (shard_keys * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    ) * 3 + role
    order = np.argsort(group_ids.astype(np.min_scalar_type(3 * shards)), kind="stable")
    group_starts = np.flatnonzero(arrays.is_run_start(group_ids[order]))
    shard, role = np.divmod(group_ids[order[group_starts]].astype(np.int32), 3)
    bounds = np.append(group_starts, len(order))
    list_columns = {
        name: RaggedArray(column[order], bounds).to_arrow()
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard, "role": role, **list_columns})


def _unpack_shard_entries(
    packed_entries: pa.Table,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    list_columns = {
        name: RaggedArray.from_arrow(packed_entries[name])
        for name in packed_entries.column_names[2:]
    }
    role = np.repeat(
        packed_entries["role"].to_numpy().astype(np.int8), list_columns["hash"].sizes
    )
    return role, {name: column.values for name, column in list_columns.items()}


def _distinct_positions(
    entries: dict[str, np.ndarray], indices: np.ndarray, keys: list[str]
) -> pa.Table:
    """Return the distinct document keys and positions of the entries at ``indices``."""
    names = [*keys, "position"]
    return (
        pa.table({name: entries[name][indices] for name in names})
        .group_by(names, use_threads=False)
        .aggregate([])
    )
