"""Score toxicity by comparing a text's likelihood under toxic and ordinary (non-toxic) language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from crescendo.llm.batches import (
    RaggedArray,
    split_batches,
    span_hashes,
    utf8_bytes,
    find_word_offsets,
)
from crescendo.llm.frames import (
    limit_arrow_batch_bytes,
    document_id,
    sample_by_hash,
    sanitize_text,
)
from crescendo.llm.kneser_ney import KneserNeyPair
from crescendo.operators.skew import LookupTable
from crescendo.sources.storage import checkpoint

_SCORE_FIELDS = ("score", "ordinary_log_likelihood", "toxic_log_likelihood")
_CALIBRATION_FOLDS = 3

# Word count at which shrinkage halves a text's margin.
_SHRINKAGE_WORDS = 100

# Stems are word prefixes of this many bytes, which keeps stemming language-agnostic.
_STEM_BYTES = 6

# Lookup table that maps non-alphanumeric ASCII to a space and leaves other bytes unchanged.
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)


@dataclass(frozen=True)
class ClassLanguageModels:
    """Word-level and stem-level language models for the ordinary and toxic classes.

    The stem models let an inflection unseen in training use the counts of words with the same stem.
    """

    pairs: tuple[KneserNeyPair, ...]

    @classmethod
    def fit(cls, texts_by_class: list[RaggedArray]) -> ClassLanguageModels:
        """Fit the models on the word and stem hashes of each class's texts."""
        return cls(
            tuple(
                map(
                    KneserNeyPair.fit,
                    zip(*map(_split_word_and_stem_hashes, texts_by_class)),
                )
            )
        )

    @property
    def neutral_margin(self) -> float:
        """The baseline per-word margin (toxic minus ordinary) of a text with no n-grams that distinguish the classes."""
        return float(np.mean([pair.neutral_margin for pair in self.pairs]))

    def log_likelihoods(self, words: RaggedArray) -> np.ndarray:
        """Return each text's per-word log-likelihood, averaged over the word and stem models, with one row per class."""
        return np.mean(
            [
                pair.log_likelihoods(texts)
                for pair, texts in zip(self.pairs, _split_word_and_stem_hashes(words))
            ],
            axis=0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration that maps their per-word margin to a probability."""

    languages: ClassLanguageModels
    slope: float
    intercept: float

    def scores(self) -> Column:
        """Return a struct column with the score and both per-word log-likelihoods of the ``text`` column."""

        def score(texts: pa.Array) -> pa.Array:
            words = (
                _hash_words_and_stems(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})])
            )
            columns = np.hstack(
                [np.zeros((len(_SCORE_FIELDS), 0)), *map(self._score, words)]
            )
            return pa.StructArray.from_arrays(list(columns), _SCORE_FIELDS)

        return arrow_udf(score, ", ".join(f"{name} double" for name in _SCORE_FIELDS))(
            sanitize_text()
        )

    def _score(self, words: RaggedArray) -> np.ndarray:
        ordinary, toxic = self.languages.log_likelihoods(words)
        score = _sigmoid(
            self.slope * _adjust_margins(self.languages, toxic - ordinary, words.sizes)
            + self.intercept
        )
        return np.stack([np.where(words.sizes > 0, score, 0), ordinary, toxic])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Distinct, untruncated texts are sampled uniformly, up to ``max_texts`` texts and ``max_bytes`` bytes per class.
    This bounds training memory and model size. Scores are calibrated on cross-validated likelihoods, with the
    classes reweighted to their proportions in the labelled data.

    Null labels and labels with no matching document are ignored, and a text with both labels counts as toxic. If
    either class is empty there is nothing to compare, and the model scores everything 0.
    """
    limit_arrow_batch_bytes(documents.sparkSession)
    valid_labels = labels.select(
        document_id(), col("toxic").cast("int").alias("toxic")
    ).where("toxic IN (0, 1)")
    valid_labels = LookupTable(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), ["doc_id"]
    )
    texts = documents.select(document_id(), sanitize_text()).withColumn(
        "draw", xxhash64("text")
    )
    labelled = valid_labels.join(
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
    )
    labelled = checkpoint(
        labelled.groupBy("draw", "bytes").agg(F.max("toxic").alias("toxic"))
    )

    class_counts = dict(labelled.groupBy("toxic").count().collect())
    hashes_by_class = [
        _select_sample_hashes(
            labelled.where(col("toxic") == label), max_texts, max_bytes
        )
        for label in (0, 1)
    ]
    sample_keys = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.concat_arrays(hashes_by_class)})
    )
    sample = (
        texts.join(broadcast(sample_keys), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
    )
    texts_by_class = _words_by_class(sample.toArrow(), hashes_by_class)
    coefficients = (
        _calibrate(texts_by_class, [class_counts[0], class_counts[1]])
        if all(map(len, texts_by_class))
        else (0.0, -np.inf)
    )
    return ToxicityModel(ClassLanguageModels.fit(texts_by_class), *coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1), and the ordinary and toxic per-word log-likelihoods for each input row.

    Scores depend only on the full text, ignoring case and punctuation. A text that is null or has no words
    scores 0. Duplicate rows and rows with a null id are scored normally; other columns are ignored.
    """
    return documents.select(document_id(), model.scores().alias("scores")).select(
        "doc_id", "scores.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return documents.where(model.scores()["score"] < threshold)


def _adjust_margins(
    language_models: ClassLanguageModels, margins: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Measure margins above the neutral baseline, so a text is not toxic merely for lacking ordinary-class n-grams.

    Short texts are shrunk toward zero because one word can dominate them. The square root spreads out the small
    margins near the decision boundary.
    """
    return np.sqrt(
        np.maximum(margins - language_models.neutral_margin, 0)
        * n_words
        / (n_words + _SHRINKAGE_WORDS)
    )


def _hash_words_and_stems(texts: pa.Array) -> RaggedArray:
    """Return a (word hash, stem hash) pair for every word of each text."""
    text = utf8_bytes(pc.utf8_lower(texts))
    data = _PUNCTUATION_TO_SPACE[text.values]
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes start with E2 80.
    latin = np.flatnonzero(data == 0xC2)
    typographic = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    data[
        np.concatenate(
            [latin, latin + 1, typographic, typographic + 1, typographic + 2]
        )
    ] = 32
    text = RaggedArray(data, text.bounds)
    starts, ends = find_word_offsets(text)
    words = span_hashes(text, starts, ends)
    stems = span_hashes(text, starts, np.minimum(ends, starts + _STEM_BYTES))
    return RaggedArray(np.column_stack([words.values, stems.values]), words.bounds)


def _split_word_and_stem_hashes(words: RaggedArray) -> list[RaggedArray]:
    return [RaggedArray(hashes, words.bounds) for hashes in words.values.T]


def _select_sample_hashes(texts: DataFrame, max_texts: int, max_bytes: int) -> pa.Array:
    """Return the smallest hashes whose texts fit within the count and byte limits."""
    hashes = []
    for text_hash, n_bytes in sample_by_hash(
        texts.select("draw", "bytes"), col("draw"), max_texts
    ).collect():
        if n_bytes <= max_bytes:
            hashes.append(text_hash)
            max_bytes -= n_bytes
    return pa.array(hashes, pa.int64())


def _words_by_class(
    sample: pa.Table, hashes_by_class: list[pa.Array]
) -> list[RaggedArray]:
    """Return the word and stem hashes of each class's sampled texts, in the order of ``hashes_by_class``."""
    words_by_hash = {}
    for batch in split_batches(sample.to_batches()):
        words = _hash_words_and_stems(batch["text"])
        words_by_hash |= {
            text_hash: words[row]
            for row, text_hash in enumerate(batch["draw"].to_pylist())
        }
    texts_by_class = (
        [words_by_hash[text_hash] for text_hash in hashes.to_pylist()]
        for hashes in hashes_by_class
    )
    empty = np.zeros((0, 2), np.uint64)
    return [
        RaggedArray.of_sizes(np.concatenate([empty, *rows]), list(map(len, rows)))
        for rows in texts_by_class
    ]


def _calibrate(
    texts_by_class: list[RaggedArray], class_counts: list[int]
) -> tuple[float, float]:
    """Fit the calibration slope and intercept on out-of-fold margins."""
    margins: list[list[np.ndarray]] = [[], []]
    for fold in range(_CALIBRATION_FOLDS):
        held_out_rows = [
            np.arange(len(texts)) % _CALIBRATION_FOLDS == fold
            for texts in texts_by_class
        ]
        held_out_words = [
            np.repeat(mask, texts.sizes)
            for mask, texts in zip(held_out_rows, texts_by_class)
        ]
        language_models = ClassLanguageModels.fit(
            [texts.where(~mask) for texts, mask in zip(texts_by_class, held_out_words)]
        )
        for label, texts in enumerate(texts_by_class):
            ordinary, toxic = language_models.log_likelihoods(
                texts.where(held_out_words[label])
            )
            margins[label].append(
                _adjust_margins(language_models, toxic - ordinary, texts.sizes)[
                    held_out_rows[label]
                ]
            )
    sample_sizes = np.array([len(texts) for texts in texts_by_class])
    # Smoothed targets keep the coefficients finite when the classes are perfectly separable (Platt, 1999).
    targets = np.repeat(
        [1 / (sample_sizes[0] + 2), 1 - 1 / (sample_sizes[1] + 2)], sample_sizes
    )
    return _fit_logistic(
        np.concatenate(margins[0] + margins[1]),
        targets,
        np.repeat(class_counts / sample_sizes, sample_sizes),
    )


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted univariate logistic regression using Newton's method with a step-halving line search."""
    design = np.column_stack([values, np.ones_like(values)])
    weights = weights / weights.sum()

    def loss(coefficients: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ coefficients) - targets * (design @ coefficients)
        )

    coefficients = np.zeros(2)
    while True:
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design + 1e-12 * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probabilities - targets))
        )
        candidate = min(
            (coefficients - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(candidate) > loss(coefficients) - 1e-12:
            return float(coefficients[0]), float(coefficients[1])
        coefficients = candidate


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
