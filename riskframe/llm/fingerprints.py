"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz, Chowdhury and Alspector 2004).

The lexicon contains the terms that are neither very common nor very rare in the corpus. A text's signature is the SHA-1
of its sorted distinct lexicon terms, so it is insensitive to word order, stop words and typos. Changing one lexicon
term does change the signature, so random subsets of the lexicon are also hashed. The subsets shrink from two thirds of
the terms to one ten-thousandth: the more two texts differ, the smaller the subsets on which they still match.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.hashing import SEED
from riskframe.llm.arrays import (
    ALPHANUMERIC,
    Words,
    find,
    flatten_bytes,
    mix64,
    odd_multipliers,
    reduce_per_row,
    count_hashes_per_row,
    chunk_texts,
)
from riskframe.llm.frames import make_text_udf, text_or_empty, unique_column_name
from riskframe.operators.partitioning import lookup
from riskframe.sources.storage import materialize

_N_SUBSETS = 80
_SUBSETS_PER_HALVING = 6
_LARGEST_SHARE = 2 / 3
_COUNT_DIGITS = 8
_SIGNATURE_DIGITS = 40
_SUBSET_DIGITS = 8
_TERM_COUNT_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of term hashes, plus the same hashes as a sorted array if they are small enough to broadcast."""

    terms: DataFrame
    shared: Broadcast | None


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    terms, _, offsets = count_hashes_per_row(words.hashes(), words.offsets)
    return terms, offsets


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _TERM_COUNT_CHUNK_BYTES):
            terms, counts = np.unique(_distinct_terms(chunk)[0], return_counts=True)
            yield pa.record_batch({"term": terms, "n_docs": counts})


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = (0.2, 0.8),
    max_broadcast_terms: int = 8_000_000,
) -> Lexicon:
    """Build a lexicon of terms whose normalised inverse document frequency, log(N / df) / log(N), is in ``idf_band``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. N counts all rows,
    including duplicates. A lexicon larger than ``max_broadcast_terms`` is joined instead of broadcast, with identical
    results.
    """
    n_docs = docs.count()
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    doc_freq_df = (
        texts.mapInArrow(_count_terms, "term long, n_docs long")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    in_band = F.col("df").between(
        n_docs ** (1 - idf_band[1]), n_docs ** (1 - idf_band[0])
    )
    terms_df = materialize(doc_freq_df.filter(in_band).select("term"))
    if terms_df.count() > max_broadcast_terms:
        return Lexicon(terms_df, None)
    return Lexicon(
        terms_df,
        docs.sparkSession.sparkContext.broadcast(
            np.sort(terms_df.toArrow()["term"].to_numpy())
        ),
    )


def _compute_signatures(
    terms: np.ndarray, in_lexicon: np.ndarray, offsets: np.ndarray, seed: int
) -> pa.Array:
    """Compute each text's fingerprint from its sorted distinct terms."""
    matched_idx = np.flatnonzero(in_lexicon)
    terms = terms[matched_idx].astype("<i8")
    offsets = np.searchsorted(matched_idx, offsets)

    hashes = mix64(terms)
    sampling_keys = hashes.astype(np.uint32)
    values = (hashes >> 32).astype(np.uint32)
    subset_hashes = np.empty((len(offsets) - 1, _N_SUBSETS), ">u4")
    for i, multiplier in enumerate(odd_multipliers(_N_SUBSETS, seed)):
        is_member = sampling_keys * multiplier < int(
            _LARGEST_SHARE * 2 ** (32 - i / _SUBSETS_PER_HALVING)
        )
        subset_hashes[:, i] = reduce_per_row(np.add, values * is_member, offsets)
    terms_by_doc = np.split(terms, offsets[1:-1])
    signatures = (
        f"{len(doc_terms):0{_COUNT_DIGITS}x}{hashlib.sha1(doc_terms).hexdigest()}"
        for doc_terms in terms_by_doc
    )
    return pa.array(
        [
            signature + row.tobytes().hex()
            for signature, row in zip(signatures, subset_hashes)
        ],
        pa.string(),
    )


def _fingerprint_texts(shared: Broadcast, seed: int, texts: pa.Array) -> pa.Array:
    terms, offsets = _distinct_terms(texts)
    return _compute_signatures(terms, find(shared.value, terms)[0], offsets, seed)


def _term_lists(texts: pa.Array) -> pa.Array:
    terms, offsets = _distinct_terms(texts)
    return pa.ListArray.from_arrays(offsets, terms)


def _fingerprint_by_join(
    texts: DataFrame, lexicon_df: DataFrame, seed: int
) -> DataFrame:
    @F.arrow_udf("string")
    def fingerprint_udf(term_lists: pa.Array) -> pa.Array:
        terms, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in term_lists.flatten().flatten()
        )
        offsets = term_lists.offsets.to_numpy()
        return _compute_signatures(terms, in_lexicon, offsets - offsets[0], seed)

    terms_df = texts.select(
        "row",
        F.explode_outer(make_text_udf(_term_lists, "array<long>")("text")).alias(
            "term"
        ),
    )
    flagged_df = lookup(
        terms_df, lexicon_df.withColumn("known", F.lit(True)), ["term"], salt_by=["row"]
    )
    sorted_terms = F.expr(
        "array_sort(collect_set(IF(term IS NULL, NULL, struct(term, known IS NOT NULL AS known))))"
    )
    return (
        flagged_df.groupBy("row")
        .agg(sorted_terms.alias("terms"))
        .select("row", fingerprint_udf("terms").alias("fingerprint"))
    )


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
    seed: int = SEED,
) -> DataFrame:
    """Add or replace ``output_col`` with the hex-encoded term count, signature and subset hashes of ``text_col``.

    A fingerprint depends only on the text, lexicon and seed, so duplicate rows and null ids need no special handling.
    All texts with no lexicon terms, including null and empty texts, share the same fingerprint. Texts are never
    truncated, and empty input produces empty output.
    """
    if lexicon.shared is not None:
        return docs.withColumn(
            output_col,
            make_text_udf(partial(_fingerprint_texts, lexicon.shared, seed), "string")(
                text_col
            ),
        )
    key_col = unique_column_name(docs, "row")
    temp_col = unique_column_name(docs, f"{output_col}_")
    keyed_df = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64(text_or_empty(text_col)))
    )
    fingerprints_df = _fingerprint_by_join(
        keyed_df.select(key_col, text_col).toDF("row", "text"), lexicon.terms, seed
    )
    return (
        keyed_df.join(fingerprints_df.toDF(key_col, temp_col), key_col)
        .withColumn(output_col, F.col(temp_col))
        .drop(key_col, temp_col)
    )


def fingerprint_term_count(fingerprint: str | Column) -> Column:
    """Extract the number of lexicon terms in a fingerprint. Unrelated texts can collide when the count is low."""
    return F.conv(F.substring(fingerprint, 1, _COUNT_DIGITS), 16, 10).cast("long")


def _similarity_batch(ones: pa.Array, others: pa.Array) -> pa.Array:
    n_header_blocks = (_COUNT_DIGITS + _SIGNATURE_DIGITS) // _SUBSET_DIGITS
    left, right = (
        flatten_bytes(side)[0].view("S8").reshape(-1, n_header_blocks + _N_SUBSETS)
        for side in (ones, others)
    )
    is_match = left == right
    non_empty = (left != right) | (left != b"0" * _SUBSET_DIGITS)

    def estimate_overlap(subset_mask: np.ndarray) -> np.ndarray:
        return 1 - 0.5 ** (
            subset_mask[:, n_header_blocks - 1 :].sum(axis=1) / _SUBSETS_PER_HALVING
        )

    return pa.array(
        estimate_overlap(is_match & non_empty) / estimate_overlap(non_empty)
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints. Equal fingerprints score 1.

    At Jaccard similarity J, about ``_SUBSETS_PER_HALVING * log2(1 / (1 - J))`` non-empty subsets match.
    """
    return F.arrow_udf(_similarity_batch, "double")(left, right)
