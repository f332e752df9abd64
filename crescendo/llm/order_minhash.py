"""Order MinHash (Marcais et al., 2019): sketches that match only if texts share k-mers in the same order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crescendo.llm import batches as arrays
from crescendo.llm.batches import GOLDEN, RaggedArray, mix64

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash the ``width``-word shingles of each lowercased text, in order. Shorter texts are padded to one shingle."""
    words = arrays.hash_words(arrays.utf8_bytes(pc.utf8_lower(texts)))
    pad_sizes = np.maximum(width - words.sizes, 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    return arrays.hash_windows(
        RaggedArray.of_sizes(padded, words.sizes + pad_sizes), width
    )


def hash_with_occurrence_index(kmers: RaggedArray) -> np.ndarray:
    """Hash each k-mer with its occurrence index within its row, so that repeated k-mers get distinct hashes."""
    salted = arrays.salt_by_row(kmers)
    duplicate_indices = np.flatnonzero(arrays.is_duplicated(salted))
    duplicate_indices = duplicate_indices[
        np.argsort(salted[duplicate_indices], kind="stable")
    ]
    run_starts = np.flatnonzero(arrays.is_run_start(salted[duplicate_indices]))
    occurrence_indices = RaggedArray(
        duplicate_indices, np.append(run_starts, len(duplicate_indices))
    ).positions()
    indexed_kmers = kmers.values.copy()
    indexed_kmers[duplicate_indices] += occurrence_indices.view(np.uint64) * GOLDEN
    return mix64(indexed_kmers)


def compute_sketch(kmers: RaggedArray, bands: int, picks: int) -> np.ndarray:
    """Compute ``bands`` sketch keys per row. Rows must not be empty.

    Each band selects the row's ``picks`` smallest occurrence-indexed k-mers under a random permutation and hashes
    them in text order.
    """
    hashes = hash_with_occurrence_index(kmers)
    positions = np.arange(len(hashes), dtype=np.uint64)
    keys = np.empty((len(kmers), bands), np.uint64)
    for band, multiplier in enumerate(
        mix64(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        # Pack the position into the low bits so that each row's minimum also gives its argmin.
        packed_ranks = hashes * multiplier
        packed_ranks &= ~_POSITION_MASK
        packed_ranks |= positions
        selected_positions = np.empty((picks, len(kmers)), np.int64)
        for indices in selected_positions:
            indices[:] = (
                np.minimum.reduceat(packed_ranks, kmers.bounds[:-1]) & _POSITION_MASK
            )
            packed_ranks[indices] |= ~_POSITION_MASK
        key = np.full(len(kmers), multiplier)
        for indices in np.sort(selected_positions, axis=0):
            key = mix64(key + kmers.values[indices])
        keys[:, band] = key
    return keys.view(np.int64)
