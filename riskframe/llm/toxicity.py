"""Score toxicity by compression distance: which of two Zstandard dictionaries compresses a text window better.

A toxic document is mostly ordinary text, so dictionaries trained on whole documents differ more by noise than by toxic
content. Instead, the toxic dictionary is trained on the windows that discriminate toxic examples, and the ordinary
dictionary on windows from non-toxic examples. Each window is one word wide. A window is a hit if its saving under the
toxic dictionary reaches a threshold, and a document is scored by its passage with the most hits, so that length does
not dilute abuse. The savings threshold and the curve from hits to scores are calibrated on held-out examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.hashing import SEED, seeded_hash
from riskframe.llm.arrays import (
    ALPHANUMERIC,
    Words,
    change_mask,
    ngram_hashes,
    sizes_to_offsets,
    offsets_to_row_indices,
    reduce_per_row,
    chunk_texts,
)
from riskframe.llm.frames import (
    select_docs_with_id,
    clean_labels,
    make_text_udf,
    text_or_empty,
)
from riskframe.llm.minhash import minhash_signatures
from riskframe.sources.storage import materialize

# Zstandard stores very short inputs uncompressed and does not search an input's last bytes. Padding avoids both limits.
_PADDING = "\n" * 15
# Fixed overhead of every compressed window: the frame, block and section headers.
_OVERHEAD_BYTES = 14
_COMPRESSION_LEVEL = 6
_FULL_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 4,
    "search_log": 9,
}
_ORDINARY_BYTES = 1 << 16
_ORDINARY_WINDOWS = 30_000
_MIN_WINDOWS = 64

_N_FOLDS = 4
_SAVINGS_THRESHOLDS = np.linspace(0.1, 0.9, 17)

# A discriminative window needs at least this share of toxic documents and this log-likelihood ratio against chance.
_MIN_PURITY, _MIN_LOG_RATIO = 0.8, 8.0


@dataclass(frozen=True)
class Windows:
    """Dictionary-encoded windows: the ``distinct`` values, the window id at each position, and per-text ``offsets``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Build one window per word of valid UTF-8 texts.

        Each window contains its word twice, so only a whole-word match compresses to a single match.
        """
        word_chunks = (
            Words.split(chunk, ALPHANUMERIC, lower=True) for chunk in chunk_texts(texts)
        )
        word_arrays, counts = zip(
            *((words.to_arrow(), np.diff(words.offsets)) for words in word_chunks)
        )
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        lowercased = pc.utf8_lower(
            encoded.dictionary.cast(pa.string())
        ).dictionary_encode()
        padded = pc.binary_join_element_wise(
            "", lowercased.dictionary, lowercased.dictionary, _PADDING, " "
        ).cast(pa.binary())
        return cls(
            padded,
            lowercased.indices.to_numpy()[encoded.indices.to_numpy()],
            sizes_to_offsets(np.concatenate(counts)),
        )

    def most_hits(self, is_hit: np.ndarray, passage_words: int) -> np.ndarray:
        """Return each text's maximum hit count in ``passage_words`` consecutive words, given a mask over ``distinct``."""
        hit_positions = np.flatnonzero(is_hit[self.numbers])
        hit_offsets = np.searchsorted(hit_positions, self.offsets)
        passage_ends = np.minimum(
            hit_positions + passage_words,
            np.repeat(self.offsets[1:], np.diff(hit_offsets)),
        )
        return reduce_per_row(
            np.maximum,
            np.searchsorted(hit_positions, passage_ends)
            - np.arange(len(hit_positions)),
            hit_offsets,
        )


def _compressed_lengths(
    dictionary: bytes, windows: list[bytes], **search_params: int
) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(dictionary),
        write_dict_id=False,
        **search_params,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return np.maximum(
        np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
        - _OVERHEAD_BYTES,
        1,
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return each window's fractional size reduction under the toxic dictionary relative to the ordinary one."""
        windows = windows.to_pylist()
        # The toxic dictionary is small and contains many similar words, so search it exhaustively.
        toxic_lengths = _compressed_lengths(self.toxic, windows, **_FULL_SEARCH_PARAMS)
        return 1 - toxic_lengths / _compressed_lengths(self.ordinary, windows)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with log-odds ``intercept + slope * log(1 + hits)``. Without dictionaries, hits are always zero."""

    dictionaries: CompressionDictionaries | None
    min_saving: float
    passage_words: int
    intercept: float
    slope: float

    def _judge(self, texts: pa.Array) -> pa.Array:
        hits = np.zeros(len(texts), np.int64)
        if self.dictionaries:
            windows = Windows.of(texts)
            hits = windows.most_hits(
                self.dictionaries.savings(windows.distinct) >= self.min_saving,
                self.passage_words,
            )
        scores = _logistic(self.intercept + self.slope * np.log1p(hits))
        return pa.record_batch({"score": scores, "n_hits": hits}).to_struct_array()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and the ``n_hits`` of its most toxic passage, without a shuffle.

        Null and empty texts have no hits. Duplicate rows and null ids are preserved. Other columns are ignored, texts
        are never truncated, and empty input returns no rows.
        """
        score_udf = make_text_udf(
            self._judge, "struct<score: double, n_hits: long>", portion_bytes=16 << 20
        )
        return docs.select(
            "doc_id", score_udf(F.make_valid_utf8(text_or_empty())).alias("verdict")
        ).select("doc_id", "verdict.*")


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample each class in seeded hash order, up to the row and byte limits.

    Each row carries ``class_rows``, the size of its class, from which sample weights are derived.
    """
    texts = select_docs_with_id(docs)
    sizes = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + 1).alias("n_bytes")
    )
    examples = sizes.join(clean_labels(labels), "doc_id").withColumn(
        "lot", F.expr(seeded_hash("doc_id", seed, "toxicity"))
    )
    examples = materialize(examples.filter(F.col("n_bytes") <= max_bytes))
    toxic, ordinary = (
        examples.filter(F.col("label") == label).orderBy("lot").limit(max_rows)
        for label in (1, 0)
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.partitionBy("label").orderBy("lot"))
    selected = (
        toxic.union(ordinary)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )
    selected = selected.join(
        examples.groupBy("label").agg(F.count("*").alias("class_rows")), "label"
    )
    sample = texts.join(F.broadcast(selected), "doc_id")
    return (
        sample.select(
            "lot", "label", "class_rows", F.make_valid_utf8("text").alias("text")
        )
        .toArrow()
        .sort_by("lot")
    )


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that are not near-duplicates of an earlier text.

    A heavily duplicated example would otherwise make all of its words look discriminative.
    """
    trigrams = (
        ngram_hashes(words.hashes(), words.offsets, 3)
        for words in map(Words.split, chunk_texts(texts))
    )
    signatures = np.vstack(
        [minhash_signatures(*chunk, count=8, seed=SEED) for chunk in trigrams]
    )
    n_first_occurrences = np.zeros(len(texts), np.int64)
    for column in signatures.T:
        n_first_occurrences[np.unique(column, return_index=True)[1]] += 1
    return n_first_occurrences > signatures.shape[1] // 2


def _select_discriminative_windows(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Return the ids of windows significantly overrepresented in toxic documents, by a likelihood-ratio test."""
    candidate_ids = np.flatnonzero(
        (toxic_counts > 0)
        & (toxic_counts >= _MIN_PURITY * (toxic_counts + ordinary_counts))
    )
    observed = np.array([toxic_counts[candidate_ids], ordinary_counts[candidate_ids]])
    totals = np.array([[toxic_counts.sum()], [ordinary_counts.sum()]]) + 1
    expected = observed.sum(axis=0) * totals / totals.sum()
    return candidate_ids[
        (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        >= _MIN_LOG_RATIO
    ]


def _train_dictionary(windows: pa.Array, dict_size: int, segment_bytes: int) -> bytes:
    samples = windows.to_pylist()
    samples *= 1 + max(
        _MIN_WINDOWS // len(samples), 3 * segment_bytes // sum(map(len, samples))
    )
    return zstandard.train_dictionary(
        dict_size,
        samples,
        k=segment_bytes,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


@dataclass(frozen=True)
class _Examples:
    """Labelled windows. ``holders`` (text indices) and ``held`` (window ids) list the distinct (text, window) pairs."""

    windows: Windows
    is_toxic: np.ndarray
    holders: np.ndarray
    held: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_toxic: np.ndarray) -> "_Examples":
        windows = Windows.of(texts)
        pairs = offsets_to_row_indices(windows.offsets) << 32 | windows.numbers
        pairs.sort()
        pairs = pairs[change_mask(pairs)]
        return cls(
            windows, is_toxic, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        )

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries | None:
        toxic_counts, ordinary_counts = (
            np.bincount(
                self.held[(train_mask & class_mask)[self.holders]],
                minlength=len(self.windows.distinct),
            )
            for class_mask in (self.is_toxic, ~self.is_toxic)
        )
        discriminative_ids = _select_discriminative_windows(
            toxic_counts, ordinary_counts
        )
        ordinary_counts[discriminative_ids] = 0
        if not len(discriminative_ids) or not ordinary_counts.any():
            return None
        most_frequent_ids = np.argsort(-ordinary_counts, kind="stable")[
            : min(_ORDINARY_WINDOWS, np.count_nonzero(ordinary_counts))
        ]
        toxic = self.windows.distinct.take(discriminative_ids)
        ordinary = self.windows.distinct.take(most_frequent_ids)
        # Use a single segment that covers all discriminative windows, so that none is split across segments.
        segment_bytes = pc.sum(pc.binary_length(toxic)).as_py() + len(_PADDING)
        return CompressionDictionaries(
            _train_dictionary(toxic, 2 * segment_bytes + 1024, segment_bytes),
            _train_dictionary(ordinary, _ORDINARY_BYTES, 256),
        )

    def hits_out_of_fold(self, passage_words: int) -> np.ndarray:
        """Return each text's hit count at each of ``_SAVINGS_THRESHOLDS``, using dictionaries trained on the other folds."""
        hits = np.zeros((len(_SAVINGS_THRESHOLDS), len(self.is_toxic)), np.int64)
        for fold in range(_N_FOLDS):
            holdout_mask = np.arange(len(self.is_toxic)) % _N_FOLDS == fold
            if dictionaries := self.train(~holdout_mask):
                holdout_window_ids = np.flatnonzero(
                    np.bincount(self.held[holdout_mask[self.holders]])
                )
                savings = np.zeros(len(self.windows.distinct))
                savings[holdout_window_ids] = dictionaries.savings(
                    self.windows.distinct.take(holdout_window_ids)
                )
                for row, threshold in zip(hits, _SAVINGS_THRESHOLDS):
                    row[holdout_mask] = self.windows.most_hits(
                        savings >= threshold, passage_words
                    )[holdout_mask]
        return hits


def _fit_platt_scaling(
    hits: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic curve and return its loss, intercept and slope.

    Platt's smoothed targets keep the coefficients finite on separable data.
    """
    n_toxic = is_toxic.sum()
    n_ordinary = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack((np.ones(len(hits)), np.log1p(hits)))
    coefficients = np.zeros(2)
    for _ in range(25):
        scores = _logistic(features @ coefficients)
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (weights * (targets - scores))
        )
    log_odds = features @ coefficients
    return (
        float(weights @ (np.logaddexp(0, log_odds) - targets * log_odds)),
        *coefficients.tolist(),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 10_000,
    max_bytes_per_class: int = 12 << 20,
    passage_words: int = 256,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit a model on a seeded sample of the labelled documents, within both per-class limits. A ``label`` of 1 is toxic.

    Null and conflicting labels are ignored, and examples are deduplicated. If no window is discriminative, for example
    when a class is missing, every text scores roughly the toxic base rate. With no examples at all, every text scores 0.
    """
    sample = _stratified_sample(
        docs, labels, max_rows_per_class, max_bytes_per_class, seed
    )
    if not sample.num_rows:
        return ToxicityModel(None, 1.0, passage_words, -np.inf, 0.0)
    class_samples = (
        sample.filter(pc.equal(sample["label"], label)) for label in (0, 1)
    )
    sample = pa.concat_tables(
        rows.filter(_non_duplicate_mask(rows["text"])) for rows in class_samples
    )
    sample_labels = sample["label"].to_numpy()
    weights = (
        sample["class_rows"].to_numpy() / np.bincount(sample_labels)[sample_labels]
    )

    examples = _Examples.of(sample["text"], sample_labels == 1)
    calibrations = [
        _fit_platt_scaling(hits, examples.is_toxic, weights)
        for hits in examples.hits_out_of_fold(passage_words)
    ]
    # Several thresholds often have about the same loss. Choose the middle one, which leaves the widest margin.
    losses = np.array([loss for loss, _, _ in calibrations])
    tied_indices = np.flatnonzero(np.isclose(losses, losses.min(), rtol=0.02))
    best_index = tied_indices[(len(tied_indices) - 1) // 2]
    (_, intercept, slope), min_saving = calibrations[best_index], float(
        _SAVINGS_THRESHOLDS[best_index]
    )
    return ToxicityModel(
        examples.train(np.ones(len(sample_labels), bool)),
        min_saving,
        passage_words,
        intercept,
        slope,
    )
