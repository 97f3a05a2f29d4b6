"""Toxicity classification by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. Each text is split into windows,
and a window's margin is the number of bytes saved by using the toxic dictionary. Windows that reach
a calibrated threshold are flagged, and a logistic regression maps the flags to a probability.

Toxic texts are mostly ordinary words, and a short insult saves fewer bytes than random matches do.
Words are therefore hashed to fixed-length codes, which prevents partial matches, and each
dictionary is trained on its class's texts filtered to the most common and class-specific words.

Null and empty texts have no windows and score like any text with no flagged window. Without
labelled documents every score is 0.5, and with a single class it is the smoothed class prior. A
score depends only on the text, so duplicates get the same score. Texts may have any length.
Scoring is a column function without a shuffle; other columns and empty tables pass through.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from logweir.llm import arrays
from logweir.llm.labelled import Sample, sample_labelled_docs, logistic

WINDOW_WORDS = 16

# Each word is encoded as two hashes: its prefix, which related words share, and the full word.
STEM_BYTES = 6

# A class-specific code must be at least this many times as frequent as in the other class.
MIN_LIFT = 16

# Number of most frequent codes to include in both dictionaries.
COMMON_CODES = 32

DICTIONARY_BYTES = 128 * 1024

_WINDOW_CODES = 2 * WINDOW_WORDS
_COMPRESSION_LEVEL = 3
_CALIBRATION_FOLDS = 4
_THRESHOLDS = range(6, 27, 3)
_COVERING_PASSES = 3
_RIDGE_PENALTY = 0.3

# Scales the significance threshold, which is corrected for vocabulary size. A value below 1 finds
# rarer insults at the cost of a few false positives, which calibration compensates for.
_EVIDENCE = 2 / 3

# Zero padding makes every window compressible, so even a single match affects the output size.
_PADDING_CODES = 2

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """Trained dictionaries, margin ``threshold`` in bytes and logistic regression ``weights``."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""

        def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _create_compressors(self.dictionaries)
            for texts in batches:
                features = _build_margin_features(
                    *window_margins(texts, compressors), self.threshold
                )
                yield pa.array(logistic((features * self.weights).sum(axis=1)))

        return arrow_udf(toxicity_score, "DOUBLE")(text)


def _encode_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as two hash codes and return the codes with per-text bounds."""
    data = arrays.ascii_lower(data)
    starts, sizes = arrays.token_spans(bounds, _IS_WORD_BYTE.take(data))
    stems = ~arrays.hash_spans(data, starts, np.minimum(sizes, STEM_BYTES))
    codes = np.column_stack([stems, arrays.hash_spans(data, starts, sizes)])
    return codes.ravel(), 2 * np.searchsorted(starts, bounds)


def _codes_to_bytes(codes: np.ndarray) -> np.ndarray:
    """Expand each code to 16 bytes, so a match saves far more than it costs to encode."""
    return np.stack([codes, arrays.mix64(codes)], axis=-1)


def _create_compressors(
    dictionaries: CompressionDictionaries,
) -> list[zstandard.ZstdCompressor]:
    zstd_dicts = (
        zstandard.ZstdCompressionDict(data) if data else None for data in dictionaries
    )
    return [
        zstandard.ZstdCompressor(_COMPRESSION_LEVEL, d, write_dict_id=False)
        for d in zstd_dicts
    ]


def window_margins(
    texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the compression margin of every window, with per-text bounds."""
    margins = [np.zeros(0, np.int64)]
    counts = np.zeros(len(texts), np.int64)
    for rows, data, bounds in arrays.iter_text_slices(texts):
        codes, code_bounds = _encode_words(data, bounds)
        sizes = np.diff(code_bounds)
        counts[rows] = -(-sizes // _WINDOW_CODES)
        window_bounds = arrays.sizes_to_bounds(counts[rows])
        positions = arrays.ranges(window_bounds[:-1] * _WINDOW_CODES, sizes)
        windows = np.zeros(
            (window_bounds[-1], _WINDOW_CODES + _PADDING_CODES), np.uint64
        )
        windows[np.divmod(positions, _WINDOW_CODES)] = codes
        buffers = _codes_to_bytes(windows)
        toxic_sizes, ordinary_sizes = (
            np.fromiter(map(len, map(c.compress, buffers)), np.int64)
            for c in compressors
        )
        margins.append(ordinary_sizes - toxic_sizes)
    return np.concatenate(margins), arrays.sizes_to_bounds(counts)


def _build_margin_features(
    margins: np.ndarray, bounds: np.ndarray, threshold: int
) -> np.ndarray:
    """Build per-text features: an intercept and the presence, count and rate of flagged windows."""
    counts = arrays.list_sums((margins >= threshold).astype(np.int64), bounds)
    rates = counts / np.maximum(np.diff(bounds), 1)
    return np.column_stack(
        [np.ones(len(counts)), counts > 0, np.log1p(counts), np.sqrt(rates)]
    )


class _EncodedSample:
    """The distinct codes of each sample text, stored as (text index, vocabulary index) pairs."""

    def __init__(self, sample: Sample):
        unique_codes = []
        for _, data, bounds in arrays.iter_text_slices(sample.texts):
            codes, code_bounds = _encode_words(data, bounds)
            unique_codes += map(np.unique, np.split(codes, code_bounds[1:-1]))
        encoded = pa.array(
            np.concatenate([np.zeros(0, np.uint64), *unique_codes])
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary.to_numpy()
        self._entries = encoded.indices.to_numpy()
        self._texts = arrays.parent_indices(
            arrays.sizes_to_bounds(list(map(len, unique_codes)))
        ).astype(np.int32)
        self._is_toxic = sample.labels == 1

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Train both dictionaries on the texts selected by ``train_mask``."""
        toxic = train_mask & self._is_toxic
        ordinary = train_mask & ~self._is_toxic
        return CompressionDictionaries(
            self._dictionary(toxic, ordinary), self._dictionary(ordinary, toxic)
        )

    def _dictionary(self, class_mask: np.ndarray, other_mask: np.ndarray) -> bytes:
        vocab_mask = self._typical(class_mask, other_mask)
        shared_counts = np.minimum(self._uses(class_mask), self._uses(other_mask))
        common = np.argsort(-shared_counts, kind="stable")[:COMMON_CODES]
        vocab_mask[common[shared_counts[common] > 0]] = True
        entry_mask = class_mask[self._texts] & vocab_mask[self._entries]
        codes = self._vocabulary[self._entries[entry_mask]]
        split_indices = arrays.run_bounds(self._texts[entry_mask])[1:-1]
        texts = [
            chunk.tobytes() for chunk in np.split(_codes_to_bytes(codes), split_indices)
        ]
        try:
            return zstandard.train_dictionary(
                DICTIONARY_BYTES,
                texts,
                k=96,
                d=8,
                split_point=1.0,
                level=_COMPRESSION_LEVEL,
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails with too few texts. Fall back to the raw codes as the dictionary.
            return _codes_to_bytes(self._vocabulary[vocab_mask]).tobytes()[
                :DICTIONARY_BYTES
            ]

    def _typical(self, class_mask: np.ndarray, other_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the codes that are significantly overrepresented in one class.

        The test is repeated on texts that contain no selected code yet, to find codes from less
        common languages and topics.
        """
        counts = self._uses(class_mask)
        other_counts = self._uses(other_mask)
        has_high_lift = (
            counts * other_counts.sum() > MIN_LIFT * other_counts * counts.sum()
        )
        is_selected = np.zeros(len(self._vocabulary), bool)
        uncovered = class_mask.copy()
        for _ in range(_COVERING_PASSES):
            counts = self._uses(uncovered)
            threshold = _EVIDENCE * np.log(1 + np.count_nonzero(counts + other_counts))
            is_selected |= has_high_lift & (
                _log_likelihood_ratio(counts, other_counts) > threshold
            )
            uncovered[self._texts[is_selected[self._entries]]] = False
        return is_selected

    def _uses(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._entries[text_mask[self._texts]], minlength=len(self._vocabulary)
        )


def _log_likelihood_ratio(*counts_by_class: np.ndarray) -> np.ndarray:
    """Return each code's log-likelihood ratio against equal class rates (Dunning, 1993)."""
    observed = np.array(counts_by_class, float)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return (observed * np.log(ratios)).sum(axis=0)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method and return the loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(25):
        probs = logistic(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge @ weights
        )
    log_odds = features @ weights
    return float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds)), weights


def train_and_calibrate(sample: Sample) -> ToxicityModel:
    """Train the dictionaries and fit the threshold and weights on out-of-fold margins."""
    encoded = _EncodedSample(sample)
    folds = np.arange(len(sample.labels)) % _CALIBRATION_FOLDS
    out_of_fold = [
        window_margins(
            sample.texts.filter(folds == fold),
            _create_compressors(encoded.train(folds != fold)),
        )
        for fold in range(_CALIBRATION_FOLDS)
    ]
    labels = sample.labels[np.argsort(folds, kind="stable")]
    fits = {
        threshold: _fit_logistic_regression(
            np.vstack(
                [_build_margin_features(*result, threshold) for result in out_of_fold]
            ),
            labels,
        )
        for threshold in _THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(
        encoded.train(folds >= 0), best_threshold, fits[best_threshold][1]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 20 * 1024**2,
) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents and ``max_bytes`` of text with a ``toxic`` label."""
    return train_and_calibrate(
        sample_labelled_docs(docs, labels, "toxic", max_rows, max_bytes)
    )
