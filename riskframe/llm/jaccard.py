"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated to one representative.
2. Representatives are shuffled on their band hashes. A bucket is keyed by its smallest id, the ``home``.
3. A text is shuffled once per distinct home among its shared buckets, rather than once per band.
4. Each pair is verified exactly once, on the full n-gram sets, at the home of the first band in which it collides.

A skewed home, one with too many texts for one task, is split into slices, and each pair of slices is processed as a
separate *tile*. A tile reports its links as counts and a spanning forest, so a cluster of near-duplicates is never
expanded into one row per pair.

Many of those comparisons are skipped as well. Jaccard distance is a metric, so by the triangle inequality all texts
within half the maximum distance of a centre are linked to each other. Such a *core* needs one comparison per text, and
its link counts follow from its size.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskframe.functions.hashing import SEED
from riskframe.llm.components import connected_components
from riskframe.llm.frames import (
    select_docs_with_id,
    deduplicate_by_id,
    with_group_aggregates,
    repartition_for_join,
    make_text_udf,
    text_or_empty,
    exclude_ids,
)
from riskframe.llm.minhash import (
    Banding,
    ngram_sets,
    jaccard_matrix,
    similarity_to_majority,
    sketch,
)
from riskframe.operators.aggregates import aggregate
from riskframe.operators.partitioning import lookup
from riskframe.sources.storage import materialize

# Number of texts sampled from a skewed home to compute its centre by majority vote. Any centre gives correct results;
# a more central one saves comparisons.
_MAJORITY_SAMPLE_SIZE = 9


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Texts are linked if their word ``n``-gram sets have similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. A slice holds about ``slice_rows`` texts or ``slice_bytes`` of text, whichever is reached first; both
    only affect how the work is partitioned.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    slice_rows: int = 512
    slice_bytes: int = 4 << 20
    seed: int = SEED

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    sketch_fn = partial(sketch, settings.n, settings.banding, settings.seed)
    sketch_col = make_text_udf(
        sketch_fn, "struct<digest: binary, buckets: array<long>>", 1 << 19
    )("text")
    sketches = texts.select(
        "doc_id",
        "text_hash",
        F.octet_length("text").alias("n_bytes"),
        sketch_col.alias("sketch"),
    )
    return sketches.select("doc_id", "text_hash", "n_bytes", "sketch.*")


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest id for each n-gram set, with the set's document count as ``n_copies``."""
    first = F.min(F.struct("doc_id", "text_hash", "n_bytes", "buckets")).alias("first")
    return (
        sketches.groupBy("digest")
        .agg(first, F.count("*").alias("n_copies"))
        .select("digest", "first.*", "n_copies")
    )


def _assign_buckets(representatives: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per representative and assigned ``home``, with the ``homes`` of all its bands."""
    banded = representatives.selectExpr(
        "doc_id", "posexplode(buckets) AS (band, bucket)"
    )
    aggregates = {"home": ("min", "doc_id"), "n_texts": ("sum", "1")}
    collisions = with_group_aggregates(
        banded, ["bucket"], "doc_id", aggregates, having="n_texts > 1"
    )
    homes_by_doc = collisions.groupBy("doc_id").agg(
        F.expr("map_from_entries(collect_list(struct(band, home)))").alias("shared")
    )
    return homes_by_doc.join(representatives, "doc_id").selectExpr(
        *("doc_id", "text_hash", "n_bytes", "n_copies", "doc_id AS core"),
        f"transform(sequence(0, {n_bands - 1}), band -> coalesce(shared[band], doc_id)) AS homes",
        "explode(array_distinct(map_values(shared))) AS home",
    )


@dataclass(frozen=True)
class _Candidates:
    """Candidate generation results: texts, sketches, representatives and their home assignments (``visits``)."""

    texts: DataFrame
    sketches: DataFrame
    representatives: DataFrame
    visits: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, settings: JoinSettings) -> "_Candidates":
        texts = select_docs_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
        sketches = materialize(
            deduplicate_by_id(_compute_sketches(texts, settings), "text_hash")
        )
        representatives = materialize(_select_representatives(sketches))
        return cls(
            texts,
            sketches,
            representatives,
            materialize(_assign_buckets(representatives, settings.banding.bands)),
        )

    def visiting_texts(self) -> DataFrame:
        """Materialize only the texts assigned to at least one home, for plans that read them more than once."""
        candidate_ids = materialize(self.visits.select("doc_id").distinct())
        return materialize(
            repartition_for_join(self.texts, candidate_ids).join(
                candidate_ids, "doc_id", "left_semi"
            )
        )

    def members(self, node_results: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``, ``n_copies`` and any results for that ``node``."""
        representatives = self.representatives.selectExpr(
            "digest", "doc_id AS representative", "n_copies"
        )
        joined = representatives.join(
            node_results, F.col("representative") == F.col("node"), "left"
        )
        non_singletons = joined.filter("n_copies > 1 OR node IS NOT NULL")
        members = lookup(
            self.sketches.select("doc_id", "digest"),
            non_singletons,
            ["digest"],
            ["doc_id"],
        )
        return members.withColumn(
            "representative", F.coalesce("representative", "doc_id")
        ).fillna({"n_copies": 1})


def _with_slices(
    assignments: DataFrame, settings: JoinSettings, is_open_expr: str = "true"
) -> DataFrame:
    """Add ``is_open`` and each home's slice counts for open and non-open rows (null if the home fits in one slice)."""
    load = f"least(1D, greatest(1D / {settings.slice_rows}, n_bytes / {settings.slice_bytes}))"
    flagged = assignments.drop("n_open", "n_other").withColumn(
        "is_open", F.expr(is_open_expr)
    )
    slice_counts = (
        f"ceil(sum(IF(is_open, {load}, 0))) AS n_open",
        f"ceil(sum(IF(is_open, 0, {load}))) AS n_other",
    )
    skewed_homes = (
        aggregate(flagged, ["home"], *slice_counts, f"sum({load}) AS load")
        .filter("load > 1")
        .drop("load")
    )
    return lookup(flagged, materialize(skewed_homes), ["home"], ["doc_id"])


def _group_into_tiles(sliced: DataFrame, texts: DataFrame) -> GroupedData:
    """Group rows by tile. In a skewed home, open slices are paired with all slices, and the rest only with open ones."""
    slice_hash = "xxhash64(home, doc_id)"
    tiled = sliced.join(texts, ["doc_id", "text_hash"]).selectExpr(
        *("home", "doc_id", "n_copies", "core", "homes", "text"),
        f"coalesce(IF(is_open, pmod({slice_hash}, n_open), n_open + pmod({slice_hash}, n_other)), 0) AS slice",
        "explode(sequence(0, nullif(coalesce(n_open + IF(is_open, n_other, 0), 1), 0) - 1)) AS facing",
    )
    ordered = tiled.selectExpr(
        "*", "least(slice, facing) AS low", "greatest(slice, facing) AS high"
    )
    return ordered.groupBy("home", "low", "high")


def _group_by_slice(sliced: DataFrame, texts: DataFrame) -> GroupedData:
    """Group rows by slice, replicating the document whose id is the ``home`` to each of that home's slices.

    In a skewed home, all pairs within a slice are verified, regardless of the band in which they first collide.
    """
    own_slice = "array(pmod(xxhash64(home, doc_id), n_open))"
    tiled = sliced.join(texts, ["doc_id", "text_hash"]).selectExpr(
        *(
            "home",
            "doc_id",
            "n_copies",
            "core",
            "IF(n_open IS NULL, homes, array(home)) AS homes",
            "text",
        ),
        f"explode(IF(n_open IS NULL, array(0L), IF(doc_id = home, sequence(0L, n_open - 1), {own_slice}))) AS slice",
    )
    return tiled.selectExpr("*", "slice AS low", "slice AS high").groupBy(
        "home", "slice"
    )


def _distinct_by_id(table: pa.Table) -> pa.Table:
    return table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])


def _find_cores(
    skewed: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each ``node`` in a core, with the core's smallest id as ``root`` and the node's ``n_links`` within it.

    A text is only tested at its smallest skewed home, so cores do not overlap. All slices of a home compute the centre
    from the same sample.
    """

    def filter_near_centre(table: pa.Table) -> pa.Table:
        table = _distinct_by_id(table)
        sets = ngram_sets(table["text"], settings.n)
        similarity = similarity_to_majority(
            sets, list(compress(sets, table["is_voter"].to_pylist()))
        )
        is_own_slice = table["slice"].to_numpy() == table["facing"].to_numpy()
        return table.select(["home", "doc_id", "n_copies"]).filter(
            is_own_slice & (similarity > (1 + settings.threshold) / 2)
        )

    first_home = F.min(F.struct("home", "n_open")).alias("first")
    candidates = (
        skewed.groupBy("doc_id", "text_hash", "n_copies")
        .agg(first_home)
        .select("*", "first.*")
        .drop("first")
    )
    rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    sample = (
        candidates.withColumn("rank", rank)
        .filter(f"rank <= {_MAJORITY_SAMPLE_SIZE}")
        .selectExpr("doc_id", "true AS is_voter")
    )
    slices = (
        materialize(candidates.join(sample, "doc_id", "left"))
        .join(texts, ["doc_id", "text_hash"])
        .selectExpr("*", "pmod(xxhash64(home, doc_id), n_open) AS slice")
        .selectExpr(
            "*",
            "explode(IF(is_voter, sequence(0L, n_open - 1), array(slice))) AS facing",
        )
        .groupBy("home", "facing")
    )
    core_members = materialize(
        slices.applyInArrow(filter_near_centre, "home long, doc_id long, n_copies long")
    )
    with_sizes = with_group_aggregates(
        core_members,
        ["home"],
        "doc_id",
        {"root": ("min", "doc_id"), "n_members": ("sum", "n_copies")},
    )
    return materialize(
        with_sizes.selectExpr(
            "home", "doc_id AS node", "root", "n_members - n_copies AS n_links"
        )
    )


def _with_cores(assignments: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each row's ``core``, and ``is_main`` to flag the core with the most rows at that home."""
    joined = assignments.join(
        cores.selectExpr("node AS doc_id", "root"), "doc_id", "left"
    )
    core_sizes = aggregate(
        joined.filter("root IS NOT NULL"), ["home", "root"], "count(*) AS n_visitors"
    )
    largest_cores = materialize(
        aggregate(
            core_sizes, ["home"], "max_by(root, struct(n_visitors, root)) AS main"
        )
    )
    core_cols = {
        "core": F.coalesce("root", "doc_id"),
        "is_main": F.expr("(root = main) IS TRUE"),
    }
    return (
        lookup(joined, largest_cores, ["home"], ["doc_id"])
        .withColumns(core_cols)
        .drop("root", "main")
    )


def _verify_tile(
    settings: JoinSettings, tile: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Verify the candidate pairs assigned to this tile.

    Returns the tile deduplicated by id, followed by the left row index, right row index and similarity of each link.
    """
    tile = _distinct_by_id(tile)
    home, low, high = (tile[name][0].as_py() for name in ("home", "low", "high"))
    homes = tile["homes"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    left, right = (
        np.flatnonzero(tile["slice"].to_numpy() == side) for side in (low, high)
    )

    collides = homes[left, None] == homes[right]
    pair_mask = collides.any(axis=2) & (
        np.take_along_axis(homes[left], collides.argmax(axis=2), axis=1) == home
    )
    pair_mask &= np.not_equal.outer(
        *(tile["core"].to_numpy()[side] for side in (left, right))
    )
    pair_mask = np.triu(pair_mask, 1) if low == high else pair_mask
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    left, right, pair_mask = (
        left[row_mask],
        right[col_mask],
        pair_mask[row_mask][:, col_mask],
    )
    if not pair_mask.size:
        return tile, left, right, np.zeros(0)

    sets = ngram_sets(tile["text"].take(np.concatenate((left, right))), settings.n)
    similarity = jaccard_matrix(sets[: len(left)], sets[len(left) :])
    row_idx, col_idx = np.nonzero(pair_mask & (similarity >= settings.threshold))
    return tile, left[row_idx], right[col_idx], similarity[row_idx, col_idx]


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def _link_summaries(tiles: GroupedData, settings: JoinSettings) -> DataFrame:
    """For each tile and linked ``node``, return its component's smallest id and its number of linked documents."""

    def summarise_links(tile: pa.Table) -> pa.Table:
        tile, left, right, _ = _verify_tile(settings, tile)
        ids = tile["doc_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = ids[_component_roots(len(tile), left, right)]
        return pa.table(
            {"home": tile["home"], "node": ids, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)

    return tiles.applyInArrow(
        summarise_links, "home long, node long, root long, n_links long"
    )


def _summarise_link_counts(
    candidates: _Candidates, settings: JoinSettings
) -> DataFrame:
    """Return summaries that count each link once: links within a core from its size, and all others from the tiles."""
    sliced = _with_slices(candidates.visits, settings)
    skewed = sliced.filter("n_open IS NOT NULL")
    if skewed.isEmpty():
        return _link_summaries(_group_into_tiles(sliced, candidates.texts), settings)
    texts = candidates.visiting_texts()
    cores = _find_cores(skewed, texts, settings)
    sliced = _with_slices(
        materialize(_with_cores(candidates.visits, cores)), settings, "NOT is_main"
    )
    return _link_summaries(_group_into_tiles(sliced, texts), settings).unionByName(
        cores
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return similar representative pairs (``left_id`` < ``right_id``, ``jaccard``) and each id's ``representative``.

    Edge cases are handled as in ``similarity_classes``, which should be preferred when clusters can be large.
    """

    def list_links(tile: pa.Table) -> pa.Table:
        tile, left, right, similarity = _verify_tile(settings, tile)
        ids = tile["doc_id"].to_numpy()
        pair_ids = {
            "left_id": ids[np.minimum(left, right)],
            "right_id": ids[np.maximum(left, right)],
        }
        return pa.table({**pair_ids, "jaccard": similarity})

    candidates = _Candidates.of(docs, settings)
    tiles = _group_into_tiles(
        _with_slices(candidates.visits, settings), candidates.texts
    )
    pairs = tiles.applyInArrow(
        list_links, "left_id long, right_id long, jaccard double"
    )
    return pairs, candidates.members(docs.sparkSession.range(0).toDF("node")).select(
        "doc_id", "representative"
    )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` and ``n_links``, the number of other documents similar to it.

    A class is a connected component of the similarity graph, identified by its smallest id. Words are split on ASCII
    whitespace and are case-sensitive. A text with fewer than ``n`` words is a single n-gram, so null, empty and blank
    texts are duplicates of each other. Rows that share an id count as one document, and rows with a null id are
    dropped. Other columns are ignored, texts are never truncated, and empty input produces no rows.
    """
    candidates = _Candidates.of(docs, settings)
    summaries = materialize(_summarise_link_counts(candidates, settings))
    roots = connected_components(summaries.select("node", "root"))
    link_counts = aggregate(summaries, ["node"], "sum(n_links) AS n_links").join(
        roots, "node", "left"
    )
    return candidates.members(link_counts).selectExpr(
        "doc_id",
        "coalesce(root, representative) AS class_id",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
    )


def find_similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as in ``similarity_classes``, skipping pairs that are already connected.

    The first pass finds the links within each slice. This fully resolves every non-skewed home, and connects most of a
    skewed one even if few of its pairs are similar. The second pass compares only the rows outside a home's largest
    component against all of its slices. Edge cases are handled as in ``similarity_classes``.
    """
    candidates = _Candidates.of(docs, settings)
    texts = candidates.visiting_texts()
    sliced = _with_slices(candidates.visits, settings)
    roots = connected_components(
        _link_summaries(_group_by_slice(sliced, texts), settings).select("node", "root")
    )
    skewed = sliced.filter("n_open IS NOT NULL")
    if not skewed.isEmpty():
        components = roots.union(roots.selectExpr("root AS node", "root").distinct())
        sliced = _with_slices(
            materialize(_with_cores(skewed, components)), settings, "NOT is_main"
        )
        cross_links = _link_summaries(
            _group_into_tiles(sliced.filter("NOT n_open <=> 0"), texts), settings
        )
        roots = connected_components(roots.union(cross_links.select("node", "root")))
    return candidates.members(roots).selectExpr(
        "doc_id", "coalesce(root, representative) AS class_id"
    )


def drop_near_copies(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping one row for the smallest id in each class. Rows with a null id pass through."""
    near_duplicates = find_similarity_groups(docs, settings).filter(
        "doc_id != class_id"
    )
    return exclude_ids(
        docs,
        near_duplicates,
        lambda df: deduplicate_by_id(df, F.xxhash64(text_or_empty())),
    )
