"""Train a causal self-attention model on all of a corpus's subword ids, and score texts of any length with it.

The softmax is class-factored (Goodman, 2001): a subword's probability is the network's probability of its class given
the context, times its relative frequency within that class in the training corpus. Classes are frequency buckets, so
the most frequent subwords each get their own. This gives a normalized distribution over the whole vocabulary at the
cost of a small softmax.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from crescendo.llm.attention import Network, NetworkShape
from crescendo.llm.batches import RaggedArray, concat_ranges, split_batches

# Reserved input ids for the start of a text and for subwords too rare to have their own embedding.
_START, _RARE = 0, 1

_WINDOWS_PER_BATCH = 256

# One (first bucket, last bucket, learning rate) per training stage. Documents are hashed into 16 buckets.
_TRAINING_SCHEDULE = ((0, 1, 0.02), (2, 15, 0.005))


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and lookup tables from subword id to input id, class and within-class log probability."""

    shape: NetworkShape
    weights: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, shape: NetworkShape, seed: int = 0
    ) -> LanguageModel:
        """Create a model with random weights and lookup tables built from the corpus subword counts."""
        counts = counts + 0.01
        ranked_ids = np.argsort(-counts, kind="stable")
        subword_to_input = np.full(len(counts), _RARE, np.min_scalar_type(shape.inputs))
        subword_to_input[ranked_ids[: shape.inputs - 2]] = np.arange(2, shape.inputs)[
            : len(counts)
        ]
        subword_to_class = np.empty(len(counts), np.min_scalar_type(shape.classes))
        cumulative_mass = np.cumsum(counts[ranked_ids])
        start = 0
        for class_id in range(shape.classes):
            assigned_mass = cumulative_mass[start] - counts[ranked_ids[start]]
            remaining_classes = shape.classes - class_id
            subword_to_class[ranked_ids[start:]] = class_id
            split_index = np.searchsorted(
                cumulative_mass,
                assigned_mass
                + (cumulative_mass[-1] - assigned_mass) / remaining_classes,
            )
            start = min(
                max(split_index, start + 1), len(counts) - remaining_classes + 1
            )
        in_class_log_probs = np.log(
            counts / np.bincount(subword_to_class, counts)[subword_to_class]
        )
        return cls(
            shape,
            shape.initial_weights(seed),
            subword_to_input,
            subword_to_class,
            in_class_log_probs,
        )

    def log10_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each row of subword ids.

        Sliding windows overlap by half and score only their second half, so every token is scored exactly once.
        Its context is at least half a window of the same text, or all preceding tokens if there are fewer.
        """
        stride = self.shape.window // 2
        inputs, targets, is_token = self.blocks(texts, stride, lead=stride)
        log_probs = Network(self.shape, self.weights).sliding_log_probabilities(
            inputs.ravel(), targets[1:]
        )
        return texts.sums(
            log_probs[is_token[1:]] + self.log_share.take(texts.values)
        ) / np.log(10)

    def blocks(
        self, texts: RaggedArray, length: int, lead: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each text into rows of ``length``; return shifted input ids, target classes and a non-padding mask.

        Each input is the previous token's input id. Each text is left-padded with ``lead`` start-of-text inputs.
        """
        padded_sizes = -(-(lead + texts.sizes) // length) * length
        starts = np.cumsum(padded_sizes) - padded_sizes + lead
        left_pad_indices = np.add.outer(starts, np.arange(-lead, 0))
        is_token = np.ones(padded_sizes.sum(), bool)
        is_token[left_pad_indices] = is_token[
            concat_ranges(starts + texts.sizes, padded_sizes - lead - texts.sizes)
        ] = False
        ids = np.zeros(len(is_token), np.intp)
        ids[is_token] = texts.values
        inputs = np.roll(self.input_of.take(ids), 1)
        inputs[left_pad_indices] = inputs[starts[texts.sizes > 0]] = _START
        return (
            inputs.reshape(-1, length),
            self.class_of.take(ids).reshape(-1, length),
            is_token.reshape(-1, length),
        )


def train_language_model(
    encoded_df: DataFrame, vocabulary_size: int, shape: NetworkShape, seed: int = 0
) -> LanguageModel:
    """Train for one epoch on the tokens in the ``ids`` column (little-endian uint32).

    In each stage, every task trains a model replica on its partition, and the replicas are averaged, weighted by
    token count (McDonald et al., 2010). A short first stage gives them a shared warm start. The resulting weights
    depend on how the rows are partitioned, but not on timing or retries.
    """
    if shape.classes > vocabulary_size:
        raise ValueError("There cannot be more classes than subwords")
    encoded_df = encoded_df.select("ids")
    counts = _sum_partition_vectors(
        encoded_df, partial(_count_tokens, size=vocabulary_size), vocabulary_size
    )
    model = LanguageModel.untrained(counts, shape, seed)
    for first_bucket, last_bucket, rate in _TRAINING_SCHEDULE:
        stage_df = encoded_df.where(
            (crc32("ids") % 16).between(first_bucket, last_bucket)
        )
        totals = _sum_partition_vectors(
            stage_df,
            partial(_train_partition, model=model, rate=rate, seed=seed),
            len(model.weights) + 1,
        )
        if totals[-1]:
            model = replace(
                model, weights=(totals[:-1] / totals[-1]).astype(np.float32)
            )
    return model


def _sum_partition_vectors(
    df: DataFrame,
    partition_fn: Callable[[Iterator[RaggedArray]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute one vector per partition and sum them, using a shuffle to scale to any number of partitions."""

    def to_sparse_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(
            RaggedArray.from_binary(batch["ids"], "<u4")
            for batch in split_batches(batches, 8 << 20, "ids")
        )
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "place": nonzero_indices,
                "amount": vector[nonzero_indices].astype(np.float64),
            }
        )

    sums = (
        df.mapInArrow(to_sparse_batches, "place long, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(sums.column(0).to_numpy(), sums.column(1).to_numpy(), size)


def _count_tokens(batches: Iterator[RaggedArray], size: int) -> np.ndarray:
    return sum(
        (np.bincount(texts.values, minlength=size) for texts in batches),
        np.zeros(size, np.int64),
    )


def _train_partition(
    batches: Iterator[RaggedArray], model: LanguageModel, rate: float, seed: int
) -> np.ndarray:
    """Train for one pass over a partition. Return the weights scaled by the token count, with that count appended."""
    network = Network(model.shape, model.weights)
    rng = np.random.default_rng(seed)
    n_tokens = 0
    for texts in batches:
        blocks = model.blocks(texts, model.shape.window)
        permutation = rng.permutation(len(blocks[0]))
        inputs, targets, is_token = (rows.take(permutation, axis=0) for rows in blocks)
        for start in range(0, len(permutation), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            network.learn(inputs[batch], targets[batch], is_token[batch], rate)
        n_tokens += len(texts.values)
    return np.append(network.weights.astype(np.float64), 1) * n_tokens
