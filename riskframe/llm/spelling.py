"""Map rare spelling variants to a much more frequent word at edit distance one.

Words are counted over the whole corpus and grouped into the leaves of ``riskframe.llm.letter_trie``. The trie is split
into shards of bounded size. Each leaf first searches the routing trie (the levels above the shard boundaries) locally.
It is then shuffled to the shards it reaches, where the search continues down to the leaves and their words are compared
with its own. Anagrams can make a leaf arbitrarily large, so an oversized leaf is shuffled without its words, which are
compared with those of the matching leaves in a separate join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    chunk_slices,
    concat_ranges,
)
from riskframe.llm.frames import text_or_empty
from riskframe.llm.letter_trie import (
    ShardRoutingTrie,
    Spellings,
    Trie,
    assign_letter_groups,
    search,
)
from riskframe.operators.aggregates import aggregate
from riskframe.operators.partitioning import lookup
from riskframe.session import compute_task_count
from riskframe.sources.local import create_local_dataframe, collect_single_row
from riskframe.sources.storage import materialize

# A-Z, a-z and the upper quarter of Latin-1, for use inside a regex character class.
LETTERS = r"A-Za-zÀ-ÿ"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_MIN_SHARD_WORDS = 10_000
_PROBES_PER_INDEXED_WORD = 4
_PAIR_BATCH_SIZE = 1 << 18

_PAIR_COLUMNS = ("word", "n", "other", "other_n")
_CANDIDATE_SCHEMA = (
    "word string, n long, other string, other_n long, vector long, other_vector long"
)


@dataclass(frozen=True)
class VariantSettings:
    """Vocabulary filters and the minimum frequency ratio of a canonical form to its variant.

    ``shard_words`` and ``leaf_words`` limit how many words a task holds and compares directly. They do not affect results.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: float = 10
    shard_words: int = 150_000
    leaf_words: int = 64

    def __post_init__(self) -> None:
        if self.min_ratio <= 1:
            raise ValueError(
                f"A form must be more common than its variant, or two could be each other's: {self}"
            )


def extract_word_occurrences(
    docs: DataFrame,
    min_length: int = VariantSettings.min_length,
    letters: str = LETTERS,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts yield no words. Duplicate rows and rows with a null id are processed like any other.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    # On non-ASCII words, ``lower`` would also change characters outside A-Z.
    is_ascii = "octet_length(word) = char_length(word)"
    lowercase_expr = f"IF({is_ascii}, lower(word), translate(word, '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}')) AS word"
    return docs.select("doc_id", F.explode(matches).alias("word")).selectExpr(
        "doc_id", lowercase_expr
    )


def count_words(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return the count ``n`` of each ``word`` that meets the length and count minimums, using map-side aggregation."""
    long_words = occurrences.filter(F.char_length("word") >= settings.min_length)
    return aggregate(long_words, ["word"], "count(*) AS n").filter(
        F.col("n") >= settings.min_count
    )


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.bincount(Spellings.of(batch["word"]).letters)
        yield pa.record_batch(
            {"letter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )


def _with_letter_vectors(vocabulary: DataFrame) -> DataFrame:
    letter_counts = (
        vocabulary.select("word")
        .mapInArrow(_count_letters, "letter long, n long")
        .groupBy("letter")
        .sum("n")
    )
    letter_groups = assign_letter_groups(dict(letter_counts.collect()))

    @F.arrow_udf("long")
    def compute_letter_vectors(words: pa.Array) -> pa.Array:
        return pa.array(Spellings.of(words).vectors(letter_groups))

    words_with_ids = vocabulary.select(
        "word", "n", F.monotonically_increasing_id().alias("word_no")
    )
    return materialize(
        words_with_ids.withColumn("vector", compute_letter_vectors("word"))
    )


def _group_into_leaves(words: DataFrame, max_leaf_words: int) -> DataFrame:
    """Collect the ``words`` of each ``vector``, leaving the array empty if the leaf is oversized.

    Each task shuffles at most ``max_leaf_words + 1`` rows per vector, just enough to detect an oversized leaf.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("word_no"))
    capped_words = words.withColumn("rank", rank).filter(
        F.col("rank") <= max_leaf_words + 1
    )
    words_expr = f"IF(count(*) <= {max_leaf_words}, collect_list(struct(word, n)), array()) AS words"
    return materialize(aggregate(capped_words, ["vector"], words_expr))


def _route_to_shards(leaves: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per leaf and ``shard`` that its search reaches.

    A leaf only searches vectors up to its own, so its ``home`` shard is the highest one reached.
    """
    weighted_vectors = leaves.select("vector", F.explode_outer("words.n"))
    boundaries = weighted_vectors.approxQuantile(
        "vector", [shard / n_shards for shard in range(1, n_shards)], 0.1 / n_shards
    )
    routing_trie = ShardRoutingTrie(np.unique(np.array(boundaries, np.int64)))

    @F.arrow_udf("array<long>")
    def find_target_shards(vectors: pa.Array) -> pa.Array:
        route_keys = [
            probes * n_shards + shards
            for probes, shards in search(routing_trie, vectors.to_numpy())
        ]
        probes, shards = np.divmod(np.unique(np.concatenate(route_keys)), n_shards)
        return pa.ListArray.from_arrays(
            np.searchsorted(probes, np.arange(len(vectors) + 1)), shards
        )

    routed = leaves.withColumn("shards", find_target_shards("vector"))
    return routed.selectExpr(
        "vector", "words", "array_max(shards) AS home", "explode(shards) AS shard"
    )


def _split_skewed_shards(
    routed_leaves: DataFrame, probe_words_per_task: int
) -> DataFrame:
    """Salt the probe leaves of each skewed shard across tasks, replicating the shard's indexed leaves to each task."""
    shard_splits = aggregate(
        routed_leaves,
        ["shard"],
        f"ceil(sum(greatest(size(words), 1)) / {probe_words_per_task}) AS n_parts",
    ).collect()
    *task_offsets, n_tasks = accumulate(
        (split.n_parts for split in shard_splits), initial=0
    )
    plan_rows = [
        (*split, task_offset) for split, task_offset in zip(shard_splits, task_offsets)
    ]
    plan_df = create_local_dataframe(
        routed_leaves.sparkSession,
        plan_rows,
        "shard long, n_parts long, first_task long",
    )
    return (
        routed_leaves.join(F.broadcast(plan_df), "shard")
        .selectExpr("*", "pmod(xxhash64(vector), n_parts) AS own_part")
        .selectExpr(
            "*",
            "explode(IF(shard = home, sequence(0L, n_parts - 1), array(own_part))) AS part",
        )
        .selectExpr(
            "*",
            "INT(first_task + part) AS tile",
            "shard = home AS resides",
            "part = own_part AS seeks",
        )
        .select("tile", "vector", "words", "resides", "seeks")
        .repartitionById(max(n_tasks, 1), "tile")
    )


def _candidate_word_pairs(
    offsets: np.ndarray, left_leaves: np.ndarray, right_leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of word index pairs for the given leaf pairs. Pairs within one leaf are emitted once."""
    left_sizes = offsets[left_leaves + 1] - offsets[left_leaves]
    right_sizes = offsets[right_leaves + 1] - offsets[right_leaves]
    n_pairs = left_sizes * right_sizes
    for chunk in chunk_slices(n_pairs, _PAIR_BATCH_SIZE):
        leaf_pair_idx = chunk.start + offsets_to_row_indices(
            sizes_to_offsets(n_pairs[chunk])
        )
        row, column = np.divmod(
            concat_ranges(np.zeros_like(n_pairs[chunk]), n_pairs[chunk]),
            right_sizes[leaf_pair_idx],
        )
        left = offsets[left_leaves[leaf_pair_idx]] + row
        right = offsets[right_leaves[leaf_pair_idx]] + column
        yield left[left > right], right[left > right]


def _search_tile(tile: pa.Table) -> pa.Table:
    """Return the tile's word pairs at edit distance one, plus the unverified vector pairs involving an oversized leaf."""
    tile = tile.sort_by("vector")
    vectors = tile["vector"].to_numpy()
    word_lists = tile["words"].combine_chunks()
    indexed_rows, probe_rows = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("resides", "seeks")
    )
    offsets, (words, counts) = (
        sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        word_lists.flatten().flatten(),
    )
    spellings = Spellings.of(words)
    is_oversized = np.diff(offsets) == 0

    matches, deferred = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    for probe_hits, indexed_hits in search(
        Trie(vectors[indexed_rows]), vectors[probe_rows]
    ):
        leaf_pairs = np.array([probe_rows[probe_hits], indexed_rows[indexed_hits]])
        deferred.append(leaf_pairs[:, is_oversized[leaf_pairs].any(axis=0)])
        matches += (
            np.array(pairs)[:, spellings.one_edit_apart(*pairs)]
            for pairs in _candidate_word_pairs(offsets, *leaf_pairs)
        )
    verified = pa.table(
        [
            column.take(side)
            for side in np.hstack(matches)
            for column in (words, counts)
        ],
        _PAIR_COLUMNS,
    )
    unverified = pa.table(
        list(vectors[np.hstack(deferred)]), ["vector", "other_vector"]
    )
    return pa.concat_tables([verified, unverified], promote_options="default")


def _verify_by_join(words: DataFrame, leaf_pairs: DataFrame) -> DataFrame:
    """Find word pairs at edit distance one in the unverified leaf pairs, joining on words with one wildcard gap.

    The number of words that share a gap key is bounded by the alphabet size, so the join key is not skewed.
    """

    @F.arrow_udf("struct<replaced: array<long>, inserted: array<long>>")
    def compute_gap_hashes(word_batch: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            Spellings.of(word_batch).gapped(), ["replaced", "inserted"]
        )

    @F.arrow_udf("boolean")
    def is_one_edit_apart(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = np.arange(2 * len(left)).reshape(2, -1)
        return pa.array(
            Spellings.of(pa.concat_arrays([left, right])).one_edit_apart(*pairs)
        )

    paired_vectors = leaf_pairs.selectExpr(
        "explode(array(vector, other_vector)) AS vector", "true AS has_met"
    ).distinct()
    left_words = materialize(
        lookup(words, paired_vectors, ["vector"], salt_by=["word_no"])
        .filter("has_met")
        .select(*words.columns)
    )
    right_words = left_words.selectExpr(
        "word AS other", "n AS other_n", "word_no AS other_no", "vector AS other_vector"
    )
    gaps = left_words.select("word_no", compute_gap_hashes("word").alias("gaps"))
    substitution_keys = gaps.selectExpr(
        "word_no AS first", "explode(gaps.replaced) AS gap"
    )
    all_keys = gaps.selectExpr(
        "word_no AS second", "explode(gaps.replaced || gaps.inserted) AS gap"
    )
    candidates = (
        substitution_keys.join(all_keys, "gap")
        .filter("first != second")
        .selectExpr("stack(2, first, second, second, first) AS (word_no, other_no)")
        .distinct()
    )
    return (
        candidates.join(left_words, "word_no")
        .join(right_words, "other_no")
        .filter("vector > other_vector OR vector = other_vector AND word_no > other_no")
        .filter(is_one_edit_apart("word", "other"))
        .transform(
            lookup,
            leaf_pairs.withColumn("is_due", F.lit(True)),
            ["vector", "other_vector"],
            ["word_no"],
        )
        .filter("is_due")
        .select(*_PAIR_COLUMNS)
    )


def find_near_words(
    vocabulary: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for each unordered pair of words at edit distance exactly one.

    An edit inserts, deletes or substitutes one code point. The input words must be distinct and are scanned several times.
    """
    words = _with_letter_vectors(vocabulary)
    n_shards = compute_task_count(
        words.sparkSession, words.count(), _MIN_SHARD_WORDS, settings.shard_words
    )
    tiles = _split_skewed_shards(
        _route_to_shards(_group_into_leaves(words, settings.leaf_words), n_shards),
        _PROBES_PER_INDEXED_WORD * settings.shard_words,
    )
    candidates = materialize(
        tiles.groupBy("tile").applyInArrow(_search_tile, _CANDIDATE_SCHEMA)
    )
    verified = candidates.filter("word IS NOT NULL").select(*_PAIR_COLUMNS)
    unverified = candidates.filter("word IS NULL").select("vector", "other_vector")
    return (
        verified
        if unverified.isEmpty()
        else verified.union(_verify_by_join(words, unverified))
    )


def _with_roots(words: DataFrame, min_ratio: float) -> DataFrame:
    """Add each word's ``root`` by pointer doubling over ``form``.

    Counts grow by at least ``min_ratio`` at every step, which bounds the chain length.
    """
    (max_count_ratio,) = collect_single_row(
        words.selectExpr("coalesce(max(form_n) / min(n), 1)")
    )
    max_chain_length = math.ceil(math.log(max_count_ratio, min_ratio))
    pointers = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        next_hops = lookup(
            pointers,
            pointers.selectExpr("word AS root", "root AS next_root"),
            ["root"],
            salt_by=["word"],
        )
        pointers = materialize(
            next_hops.selectExpr("word", "coalesce(next_root, root) AS root")
        )
    words_with_roots = words.join(pointers, "word", "left")
    return words_with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return each vocabulary ``word`` with its count ``n``, neighbour count ``n_near``, canonical ``form`` and ``root``.

    ``form`` is the most frequent word at edit distance one, with ties broken by code point order, provided its count
    ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms,
    or the word itself if it has no form. Null words and other columns are ignored, words may be of any length, and
    empty input returns no rows.
    """
    vocabulary = materialize(count_words(occurrences, settings))
    symmetrize_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    neighbours = (
        find_near_words(vocabulary, settings)
        .selectExpr(symmetrize_expr)
        .unionByName(vocabulary, allowMissingColumns=True)
    )
    best_form_expr = f"min(IF(other_n >= {settings.min_ratio} * n, struct(-other_n AS rarity, other), NULL)) AS best"
    neighbour_stats = aggregate(
        neighbours, ["word", "n"], "count(other) AS n_near", best_form_expr
    )
    words_with_forms = neighbour_stats.selectExpr(
        "word", "n", "n_near", "best.other AS form", "-best.rarity AS form_n"
    )
    return _with_roots(materialize(words_with_forms), settings.min_ratio)
