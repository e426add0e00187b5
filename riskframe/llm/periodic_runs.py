"""Find and collapse periodic runs: spans of text in which a sequence of words repeats consecutively.

A run is a maximal span of at least two periods in which words one period apart are identical, using the smallest such
period. Runs may overlap and nest. ``riskframe.llm.synchronising`` finds all of them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.llm.arrays import Words, coverage_mask
from riskframe.llm.frames import make_text_udf
from riskframe.llm.synchronising import find_runs

MIN_RUN_WORDS = 12

_RUNS_RESULT_SCHEMA = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, kept: binary>"


def _find_runs_batch(min_words: int, texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    word_array = words.to_arrow()
    text_indices, runs = find_runs(
        word_array.dictionary_encode().indices.to_numpy(), words.offsets
    )
    order = np.lexsort((runs.periods, runs.starts))
    order = order[runs.lengths[order] >= min_words]
    text_indices = text_indices[order]
    runs = runs.only(order)

    starts = runs.starts - words.offsets[text_indices]
    runs_batch = pa.record_batch(
        {"start": starts, "length": runs.lengths, "period": runs.periods}
    )
    kept_indices = np.flatnonzero(
        ~coverage_mask(runs.starts + runs.periods, runs.ends, len(word_array))
    )
    kept_words = pa.ListArray.from_arrays(
        np.searchsorted(kept_indices, words.offsets), word_array.take(kept_indices)
    )
    result_columns = {
        "n_words": np.diff(words.offsets),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(runs.starts, words.offsets), runs_batch.to_struct_array()
        ),
        "kept": pc.binary_join(kept_words, b" "),
    }
    return pa.record_batch(result_columns).to_struct_array()


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` of at least ``min_words``, and the ``collapsed`` text for each row.

    Words are whitespace-delimited and indexed from 0. A run has a ``start``, a ``length`` and a ``period``, and runs
    are sorted by start and then period. The collapsed text drops every word after the first period of any run, and
    joins the rest with single spaces. A null, empty or blank text has no runs and collapses to an empty string. There
    is no shuffle: duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no
    rows. A task holds about a megabyte of text at a time, or a single longer text in full.
    """
    results = docs.select(
        "doc_id",
        make_text_udf(partial(_find_runs_batch, min_words), _RUNS_RESULT_SCHEMA)(
            "text"
        ).alias("found"),
    )
    return results.selectExpr(
        "doc_id", "found.n_words", "found.runs", "STRING(found.kept) AS collapsed"
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Reduce ``find_periodic_runs`` output to fixed-width columns: run count, longest run, and run and text digests.

    Ties for the longest run go to the first. The longest-run columns are null if there are no runs.
    """
    sort_keys_expr = "transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run.length))"
    lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return runs_df.selectExpr(
        "*", f"array_min({sort_keys_expr}) AS longest"
    ).selectExpr(
        "doc_id",
        "BIGINT(size(runs)) AS n_runs",
        *("longest.start", "longest.length", "longest.period"),
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
