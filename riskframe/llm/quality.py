"""A quality classifier: regularised quadratic discriminant analysis (Friedman 1989) of document statistics.

Each class is a Gaussian over about a dozen language-independent features. Spark aggregates its moments over all
labelled rows. Its covariance is shrunk and factorised once, so scoring costs only two small matrix products.
"""

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    Words,
    make_byte_class,
    change_mask,
    flatten_bytes,
    ngram_hashes,
    in_byte_class,
    reduce_per_row,
    count_hashes_per_row,
)
from riskframe.llm.frames import clean_labels, make_text_udf

_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": make_byte_class(string.ascii_uppercase.encode()),
    "digits": make_byte_class(string.digits.encode()),
    "sentence_marks": make_byte_class(_PUNCTUATION),
    "symbols": make_byte_class(
        string.punctuation.encode().translate(None, _PUNCTUATION)
    ),
    "line_ends": make_byte_class(b"\n"),
}
_WORD_RATIOS = (
    "short_words",
    "symbol_endings",
    "stutters",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
)
STATISTICS = ("log_words", "log_word_length", *_BYTE_CLASSES, *_WORD_RATIOS)

# Smooth the ratios with this many neutral pseudo-words, so that very short texts do not produce extreme values.
_PRIOR_WORDS, _PRIOR_WORD_BYTES = 4, 5
_MIN_VARIANCE = 1e-6


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text. Sizes are log-scaled; ratios use a variance-stabilising arcsine transform."""
    (data, byte_offsets), words = flatten_bytes(texts), Words.split(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.diff(words.offsets)
    _, frequencies, distinct_offsets = count_hashes_per_row(hashes, words.offsets)
    trigrams, trigram_offsets = ngram_hashes(hashes, words.offsets, 3)
    repeats_previous = ~change_mask(hashes)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False

    def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    byte_counts = [
        count_per_row(in_byte_class(data, byte_class), byte_offsets)
        for byte_class in _BYTE_CLASSES.values()
    ]
    word_counts = [
        count_per_row(lengths <= 3, words.offsets),
        count_per_row(
            in_byte_class(data[words.ends - 1], _BYTE_CLASSES["symbols"]), words.offsets
        ),
        count_per_row(repeats_previous, words.offsets),
        n_words - np.diff(distinct_offsets),
        reduce_per_row(np.maximum, frequencies - 1, distinct_offsets),
        np.diff(trigram_offsets)
        - np.diff(count_hashes_per_row(trigrams, trigram_offsets)[2]),
    ]
    prior_bytes = _PRIOR_WORDS * _PRIOR_WORD_BYTES
    mean_word_length = (
        reduce_per_row(np.add, lengths, words.offsets) + prior_bytes
    ) / (n_words + _PRIOR_WORDS)
    ratios = np.vstack(
        (
            byte_counts / (np.diff(byte_offsets) + prior_bytes),
            word_counts / (n_words + _PRIOR_WORDS),
        )
    )
    return np.column_stack(
        (np.log1p(n_words), np.log(mean_word_length), *np.arcsin(np.sqrt(ratios)))
    )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTICS),
        compute_text_statistics(texts).ravel(),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for every row, including duplicates and rows with a null id.

    The statistics are always finite. Null text is treated as empty, texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id",
        make_text_udf(_statistics_as_lists, "array<double>")("text").alias(
            "statistics"
        ),
    )


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, inverse Cholesky factor of the covariance, and log(prior / sqrt(determinant))."""

    mean: np.ndarray
    whitener: np.ndarray
    log_height: float

    @classmethod
    def factored(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "Gaussian":
        """Build a Gaussian, factorising the covariance once for reuse across all scored rows."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            float(np.log(prior) - np.log(np.diag(cholesky)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log_height`` minus half the squared Mahalanobis distance."""
        return (
            self.log_height
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Classifier of poor and good documents. Scores are all 1 with no poor examples, and all 0 with only poor ones."""

    poor: Gaussian | None
    good: Gaussian | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each feature row belongs to a good document."""
        if self.poor is None or self.good is None:
            return np.full(len(features), float(self.poor is None))
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, statistics: str | Column = "statistics") -> Column:
        """Return a score from 0 to 1 for a column produced by ``document_statistics``."""

        @F.arrow_udf("double")
        def score_udf(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    features.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        return score_udf(statistics)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least ``min_score``. Each row is scored on its text alone, without a shuffle."""
        score_udf = make_text_udf(
            lambda texts: pa.array(self.probabilities(compute_text_statistics(texts))),
            "double",
        )
        return docs.filter(score_udf("text") >= min_score)


def _class_moments(
    examples: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, mean and covariance for each label."""
    n_features = len(STATISTICS)
    means_sql = ", ".join(f"avg(statistics[{i}])" for i in range(n_features))
    pairs = combinations_with_replacement(range(n_features), 2)
    products_sql = ", ".join(
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in pairs
    )
    aggregated = examples.groupBy("label").agg(
        F.count("*"), F.expr(f"array({means_sql})"), F.expr(f"array({products_sql})")
    )
    moments = {}
    for label, n_rows, mean, upper_triangle in aggregated.collect():
        second_moment = np.zeros((n_features, n_features))
        second_moment[np.triu_indices(n_features)] = second_moment.T[
            np.triu_indices(n_features)
        ] = upper_triangle
        moments[label] = n_rows, np.array(mean), second_moment - np.outer(mean, mean)
    return moments


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on every row of ``document_statistics`` for which ``labels`` has a ``label``: 1 is good and 0 is poor.

    Each class covariance is blended with the pooled within-class covariance by ``pooling``, then shrunk towards the
    diagonal of total variances by ``shrinkage``, so fitting works even with one example or a constant feature. Null
    and conflicting labels are ignored.
    """
    moments = _class_moments(
        statistics.select("doc_id", "statistics").join(clean_labels(labels), "doc_id")
    )
    total_rows = sum(n_rows for n_rows, _, _ in moments.values())
    global_mean = sum(
        n_rows / total_rows * mean for n_rows, mean, _ in moments.values()
    )
    pooled_cov = sum(
        n_rows / total_rows * covariance for n_rows, _, covariance in moments.values()
    )
    between_class_var = sum(
        n_rows / total_rows * np.square(mean - global_mean)
        for n_rows, mean, _ in moments.values()
    )

    classes = {}
    for label, (n_rows, mean, covariance) in moments.items():
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * (np.diag(pooled_cov) + between_class_var) + _MIN_VARIANCE
        )
        classes[label] = Gaussian.factored(mean, shrunk_cov, n_rows / total_rows)
    return QualityModel(classes.get(0), classes.get(1))
