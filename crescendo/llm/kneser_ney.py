"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

An n-gram keeps class-specific counts only if its rate differs significantly between the classes. All other counts,
plus the mass discounted from the retained ones, are pooled into a unigram distribution that both models back off to.
Rare and neutral n-grams are thus about equally likely in both, so their sampling noise does not affect the comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from crescendo.llm.batches import RaggedArray, is_duplicated, is_run_start

DISCOUNT = 0.75

# An n-gram differs significantly between classes if both its G statistic and its rate ratio reach these thresholds.
MIN_EVIDENCE = 12.0
MIN_RATE_RATIO = 4.0


@dataclass(frozen=True)
class KneserNeyPair:
    """Natural-log probabilities in backoff form, with one row per class.

    Word ids are indices into ``vocabulary``. The next two ids are the unknown-word token and the start-of-text
    token, in that order. A bigram's id is ``context * (len(vocabulary) + 2) + word``.
    """

    vocabulary: pd.Index
    word_logs: np.ndarray
    backoff_logs: np.ndarray
    pairs: pd.Index
    pair_logs: np.ndarray

    @classmethod
    def fit(cls, texts_by_class: Sequence[RaggedArray]) -> KneserNeyPair:
        """Fit both models on the word hashes of each class's texts. Words seen only once are treated as unknown."""
        vocabulary = _build_vocabulary(texts_by_class)
        n_ids = len(vocabulary) + 2
        class_counts = [_NgramCounts(vocabulary, texts) for texts in texts_by_class]

        continuations = np.stack([counts.continuations for counts in class_counts])
        totals = continuations.sum(axis=1, keepdims=True)
        # Continuation counts ignore duplicated passages, and document frequencies ignore repeats within a text.
        effective_counts = np.minimum(
            continuations, np.stack([counts.texts_with for counts in class_counts])
        )
        exposure = np.array([[len(texts.values)] for texts in texts_by_class])
        class_mass = np.where(
            _rates_differ_significantly(effective_counts, exposure),
            np.maximum(continuations - DISCOUNT, 0),
            0,
        )
        class_mass[:, len(vocabulary) :] = 0
        shared_counts = (continuations - class_mass).sum(axis=0)
        shared_counts[len(vocabulary)] += 1
        class_mass /= np.maximum(totals, 1)
        unigram_probs = (
            class_mass
            + (1 - class_mass.sum(axis=1, keepdims=True))
            * shared_counts
            / shared_counts.sum()
        )

        bigrams = np.union1d(*(counts.pairs for counts in class_counts))
        context_ids, word_ids = np.divmod(bigrams, n_ids)
        bigram_counts, bigram_continuations = np.stack(
            [counts.of_pairs(bigrams) for counts in class_counts], axis=1
        )
        context_counts = np.stack(
            [counts.contexts[context_ids] for counts in class_counts]
        )
        is_significant = _rates_differ_significantly(
            bigram_continuations, context_counts * unigram_probs[:, word_ids]
        )
        context_ids, word_ids = context_ids[is_significant], word_ids[is_significant]
        class_mass = np.maximum(
            bigram_counts[:, is_significant] - DISCOUNT, 0
        ) / np.maximum(context_counts[:, is_significant], 1)
        backoff = 1 - np.stack(
            [np.bincount(context_ids, probs, n_ids) for probs in class_mass]
        )
        bigram_log_probs = np.log(
            class_mass + backoff[:, context_ids] * unigram_probs[:, word_ids]
        )
        return cls(
            vocabulary,
            np.log(unigram_probs[:, :-1]),
            np.log(backoff),
            pd.Index(bigrams[is_significant]),
            bigram_log_probs,
        )

    @property
    def neutral_margin(self) -> float:
        """Per-word log-likelihood ratio of the second model to the first on text with no class-specific n-grams."""
        return float(self.word_logs[1, -1] - self.word_logs[0, -1])

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's mean log-likelihood per word, with one row per class. Texts without words score 0."""
        context_ids, word_ids = _encode_bigrams(self.vocabulary, texts)
        bigram_indices = self.pairs.get_indexer(
            context_ids * (len(self.vocabulary) + 2) + word_ids
        )
        matched = np.flatnonzero(bigram_indices >= 0)
        totals = []
        for unigram_log_probs, log_backoff, bigram_log_probs in zip(
            self.word_logs, self.backoff_logs, self.pair_logs
        ):
            log_probs = log_backoff[context_ids] + unigram_log_probs[word_ids]
            log_probs[matched] = bigram_log_probs[bigram_indices[matched]]
            totals.append(texts.sums(log_probs))
        return np.stack(totals) / np.maximum(texts.sizes, 1)


class _NgramCounts:
    """N-gram counts for one class. Singleton bigrams (the majority) contribute to word counts but are not stored."""

    def __init__(self, vocabulary: pd.Index, texts: RaggedArray):
        n_ids = len(vocabulary) + 2
        context_ids, word_ids = _encode_bigrams(vocabulary, texts)
        self.contexts = np.bincount(context_ids, minlength=n_ids)
        self.texts_with = np.bincount(
            _distinct(texts.rows() * n_ids + word_ids) % n_ids, minlength=n_ids
        )
        self.continuations = np.bincount(
            _distinct(context_ids * n_ids + word_ids) % n_ids, minlength=n_ids
        )

        repeated = np.flatnonzero(is_duplicated(context_ids * n_ids + word_ids))
        bigrams = context_ids[repeated] * n_ids + word_ids[repeated]
        self.pairs, self.pair_counts = np.unique(bigrams, return_counts=True)
        preceding_ids = np.where(
            context_ids[repeated] == n_ids - 1, n_ids - 1, context_ids[repeated - 1]
        )
        self._pair_continuations = np.bincount(
            _distinct(np.searchsorted(self.pairs, bigrams) * n_ids + preceding_ids)
            // n_ids
        )

    def of_pairs(self, bigrams: np.ndarray) -> np.ndarray:
        """Return two rows: each bigram's occurrence count and its continuation count (distinct preceding words)."""
        indices = np.searchsorted(self.pairs, bigrams)
        matched = np.flatnonzero(np.append(self.pairs, -1)[indices] == bigrams)
        counts = np.zeros((2, len(bigrams)), np.int64)
        counts[:, matched] = (
            self.pair_counts[indices[matched]],
            self._pair_continuations[indices[matched]],
        )
        return counts


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Unlike ``np.unique``, this sorts ``values`` in place."""
    values.sort()
    return values[is_run_start(values)]


def _build_vocabulary(texts_by_class: Sequence[RaggedArray]) -> pd.Index:
    words = np.concatenate([texts.values for texts in texts_by_class])
    words.sort()
    return pd.Index(_distinct(words[~is_run_start(words)]))


def _encode_bigrams(
    vocabulary: pd.Index, texts: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context id and word id for each word in ``texts``."""
    word_ids = vocabulary.get_indexer(texts.values)
    word_ids[word_ids < 0] = len(vocabulary)
    context_ids = np.roll(word_ids, 1)
    context_ids[texts.bounds[:-1][texts.sizes > 0]] = len(vocabulary) + 1
    return context_ids, word_ids


def _rates_differ_significantly(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Flag columns where the two class rates (count / exposure) meet both the G-test and rate-ratio thresholds."""
    exposure = exposure + 1e-12
    expected = counts.sum(axis=0) * exposure / exposure.sum(axis=0)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-300))
    ).sum(axis=0)
    rates = counts / exposure
    return (g_statistic >= MIN_EVIDENCE) & (
        rates.max(axis=0) >= MIN_RATE_RATIO * rates.min(axis=0)
    )
