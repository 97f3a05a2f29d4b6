"""Quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013) on a bounded sample of labelled
documents. L1 regularisation leaves most weights at zero, and scoring takes the dot product of the
remaining weights with the sparse vector of the full text. Scoring needs no shuffle.

Null and empty texts have no n-grams and are scored on the intercept alone. With no labelled
documents, every score is 0.5. Scores depend only on the text, so duplicate rows and identical texts
get the same score. Texts may have any length, and empty input produces an empty result.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from logweir.llm.arrays import (
    hash_pairs,
    hash_tokens,
    is_space,
    parent_indices,
    run_bounds,
    iter_text_slices,
)
from logweir.llm.labelled import Sample, sample_labelled_docs, logistic

FEATURE_BITS = 20

_INTERCEPT_INDEX = 2**FEATURE_BITS
_REPEAT_MARKER = np.uint64(1)

# Tokens are runs of alphanumerics (including all non-ASCII bytes) or runs of symbols.
_BYTE_CLASSES = np.array(
    [1 if code > 127 or chr(code).isalnum() else 2 for code in range(256)]
)
_BYTE_CLASSES = np.where(is_space(np.arange(256)), 0, _BYTE_CLASSES).astype(np.uint8)


class FtrlSettings(NamedTuple):
    """FTRL-Proximal hyperparameters, named as in the paper."""

    alpha: float = 10.0
    beta: float = 0.2
    l1: float = 0.01
    l2: float = 0.003
    epochs: int = 4


class QualityModel(NamedTuple):
    """Sparse model with at most ``2 ** FEATURE_BITS`` non-zero weights, keyed by feature hash."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality."""

        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(2**FEATURE_BITS, np.float32)
            weights[self.features] = self.weights
            for texts in batches:
                margins = np.full(len(texts), self.intercept)
                for rows, data, bounds in iter_text_slices(texts):
                    text_indices, features, values = ngram_vectors(data, bounds)
                    products = weights[features] * values
                    margins[rows] += np.bincount(
                        text_indices, products, len(bounds) - 1
                    )
                yield pa.array(logistic(margins))

        return arrow_udf(quality_score, "DOUBLE")(text)


def ngram_vectors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return hashed unigram and bigram vectors as sorted (text index, feature, value) arrays.

    Each value is the square root of the n-gram's relative frequency in its text, so vectors have
    unit L2 norm. A token equal to the previous one is replaced by a token-independent repeat marker.
    """
    tokens, token_bounds = hash_tokens(data, bounds, _BYTE_CLASSES.take(data))
    text_indices = parent_indices(token_bounds)
    has_next = text_indices[:-1] == text_indices[1:]
    tokens[1:][has_next & (tokens[:-1] == tokens[1:])] = _REPEAT_MARKER
    ngrams = np.concatenate([tokens, hash_pairs(tokens[:-1], tokens[1:])[has_next]])
    text_indices = np.concatenate([text_indices, text_indices[1:][has_next]])

    mask = 2**FEATURE_BITS - 1
    packed_keys = np.sort(text_indices << FEATURE_BITS | ngrams.view(np.int64) & mask)
    runs = run_bounds(packed_keys)
    packed_keys = packed_keys[runs[:-1]]
    text_indices = packed_keys >> FEATURE_BITS
    ngram_counts = 2 * np.diff(token_bounds) - 1
    return (
        text_indices,
        packed_keys & mask,
        np.sqrt(np.diff(runs) / ngram_counts[text_indices]),
    )


def _iter_examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's features and values, with a constant feature for the intercept."""
    for _, data, bounds in iter_text_slices(texts):
        text_indices, features, values = ngram_vectors(data, bounds)
        for start, stop in pairwise(
            np.searchsorted(text_indices, np.arange(len(bounds)))
        ):
            yield (
                np.append(features[start:stop], _INTERCEPT_INDEX).astype(np.int32),
                np.append(values[start:stop], 1).astype(np.float32),
            )


def train_ftrl(sample: Sample, settings: FtrlSettings) -> QualityModel:
    """Train online with FTRL-Proximal. Each weight minimises its cumulative regularised loss.

    As in the paper, ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
    """
    z, n = np.zeros((2, _INTERCEPT_INDEX + 1))

    def compute_weights(z_i: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z_i, -settings.l1, settings.l1) - z_i
        return soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    examples = list(zip(_iter_examples(sample.texts), sample.labels))
    for (features, values), label in examples * settings.epochs:
        z_i, n_i = z[features], n[features]
        sqrt_n = np.sqrt(n_i)
        weights = compute_weights(z_i, sqrt_n)
        gradient = (logistic(np.sum(weights * values)) - label) * values
        n[features] = n_i = n_i + gradient**2
        z[features] = (
            z_i + gradient - (np.sqrt(n_i) - sqrt_n) / settings.alpha * weights
        )

    weights = compute_weights(z, np.sqrt(n))
    nonzero = np.flatnonzero(weights[:_INTERCEPT_INDEX]).astype(np.int32)
    return QualityModel(
        nonzero, weights[nonzero].astype(np.float32), float(weights[_INTERCEPT_INDEX])
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 * 1024**2,
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Fit on the ``quality`` label, using up to ``max_rows`` documents and ``max_bytes`` of text."""
    return train_ftrl(
        sample_labelled_docs(docs, labels, "quality", max_rows, max_bytes), settings
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.where(model.score("text") >= min_score)
