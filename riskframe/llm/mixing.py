"""Mix sources to target weights using only DataFrame operations.

Each source's documents are concatenated in a seeded order, repeated until its target is reached, and split into blocks
of words. A hypergeometric splitting tree distributes the sources' exact block quotas across the output shards. Each
shard takes its own range of a permutation of the blocks, and shuffles their documents locally.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.hashing import SEED, seeded_hash
from riskframe.functions.literals import quoted
from riskframe.llm.frames import (
    WHITESPACE_CHARS,
    repartition_by_id,
    select_docs_with_id,
    deduplicate_by_id,
    text_or_empty,
    unique_column_name,
)
from riskframe.llm.hypergeometric import split_quotas
from riskframe.session import get_parallelism
from riskframe.sources.local import collect_single_row
from riskframe.sources.storage import materialize

# A prime larger than any source's block count, so that modular multiplication by it permutes the blocks.
_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_epochs`` passes over any source.

    The sources table is broadcast, and the root of the splitting tree holds a count per source, so inputs with more
    than ``max_sources`` sources are rejected.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1 << 14
    shard_words: int = 1 << 22
    min_shards: int = 16
    max_sources: int = 100_000
    seed: int = SEED


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get a weight of 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cycling_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources in code-point order, with the null source last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix.

    ``draws`` has one row per use of a document: ``doc_id``, ``epoch``, ``size``, ``words``, ``shard`` and ``place``.
    """

    sizes: DataFrame
    draws: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` from it.

        ``shards`` lists the shard of each of its draws in ascending order, so it has at most one entry per epoch.
        """
        aggregations = F.sum("words").alias("taken"), F.sort_array(
            F.collect_list("shard")
        ).alias("shards")
        return self.sizes.join(
            self.draws.groupBy("doc_id").agg(*aggregations), "doc_id", "left"
        ).selectExpr(
            *("doc_id", "size", "source_size", "target"),
            "coalesce(taken, 0L) AS taken",
            "coalesce(shards, array()) AS shards",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus: one row of ``docs`` per draw, truncated to the number of words drawn.

        Each shard is a separate partition in random order, whose size does not grow with the corpus.
        """
        draw_col = unique_column_name(docs, "draw")
        draws = self.draws.select(
            "doc_id", F.struct("size", "words", "shard", "place").alias(draw_col)
        )
        # The join needs the texts partitioned by id anyway, so deduplicating by id adds no shuffle.
        partitioned_docs = repartition_by_id(docs.filter("doc_id IS NOT NULL"))
        sampled_docs = deduplicate_by_id(
            partitioned_docs,
            F.xxhash64(text_or_empty()),
            F.col("source").cast("string"),
        ).join(draws, "doc_id")
        words = F.split("text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
        is_truncated = F.expr(f"{draw_col}.words < {draw_col}.size")
        truncated_text = F.when(
            is_truncated,
            F.array_join(F.slice(words, 1, F.col(f"{draw_col}.words").cast("int")), ""),
        )
        return (
            sampled_docs.withColumn("text", truncated_text.otherwise(F.col("text")))
            .repartitionById(self.n_shards, F.col(f"{draw_col}.shard").cast("int"))
            .sortWithinPartitions(f"{draw_col}.shard", f"{draw_col}.place")
            .select(*map(quoted, docs.columns))
        )


def _allocate_word_targets(
    source_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate words by weight, redistributing any excess over a source's capacity to the others (water-filling).

    Sources saturate in order of capacity per unit weight. Assuming that the first k are saturated gives a candidate
    level of words per unit weight for the rest, and the true level is the maximum of these candidates.
    """
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(
        F.try_divide("capacity", "weight").asc_nulls_last(), "source_no"
    )
    target_words = settings.share * F.sum("source_size").over(global_window)
    remaining_words = target_words - (
        F.sum("capacity").over(saturation_window) - F.col("capacity")
    )
    remaining_weight = F.sum("weight").over(global_window) - (
        F.sum("weight").over(saturation_window) - F.col("weight")
    )
    return (
        source_sizes.withColumn(
            "source_no",
            F.row_number().over(global_window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumns(
            {
                "weight": F.greatest(weight, F.lit(0.0)),
                "capacity": settings.max_epochs * F.col("source_size"),
            }
        )
        .withColumn(
            "level",
            F.when(
                F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
            ).otherwise(0.0),
        )
        .withColumn(
            "target",
            F.least("capacity", F.max("level").over(global_window) * F.col("weight")),
        )
        .selectExpr(
            "source",
            "source_no",
            "source_size",
            "target",
            "BIGINT(round(target)) AS quota",
        )
        .selectExpr("*", f"ceil(quota / {settings.block_words}) AS n_blocks")
    )


def _with_start_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source, using a prefix sum split across hash slices."""
    slice_bits = get_parallelism(sizes.sparkSession).bit_length() + 2
    sliced = sizes.selectExpr(
        "*", f"{seeded_hash('doc_id', seed, 'mix')} AS lot"
    ).withColumn("slice", F.shiftright("lot", 64 - slice_bits))
    slice_offsets = (
        sliced.groupBy("source_no", "slice")
        .agg(F.sum("size").alias("words"))
        .selectExpr(
            "source_no",
            "slice",
            "sum(words) OVER (PARTITION BY source_no ORDER BY slice) - words AS opening",
        )
    )
    offset_in_slice = "sum(size) OVER (PARTITION BY source_no, slice ORDER BY lot ROWS UNBOUNDED PRECEDING) - size"
    return sliced.join(slice_offsets, ["source_no", "slice"]).selectExpr(
        "*", f"opening + {offset_in_slice} AS start"
    )


def _assign_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per use of a document within its source's quota, with the block in which it starts."""
    return (
        _with_start_offsets(sizes.filter("size > 0"), settings.seed)
        .filter("start < quota")
        .selectExpr(
            "*",
            "posexplode(sequence(start, quota - 1, source_size)) AS (epoch, position)",
        )
        .selectExpr(
            "doc_id",
            "epoch",
            "size",
            "least(size, quota - position) AS words",
            "source_no",
            f"position DIV {settings.block_words} AS block",
        )
    )


def _assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every source."""
    permuted_block = f"(draw * {_STRIDE} + pmod({seeded_hash('source_no', seed, 'blocks')}, n_blocks)) % n_blocks"
    return (
        split_quotas(sources, n_shards, seed)
        .join(F.broadcast(sources.select("source_no", "n_blocks")), "source_no")
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + n_draws - 1)) AS draw"
        )
        .selectExpr("source_no", f"{permuted_block} AS block", "shard")
    )


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents by ``source``. ``weight`` may reference ``source``, ``source_no`` and ``source_size``.

    Sizes are counts of words delimited by ASCII whitespace. Each source meets its target to the nearest word, which
    truncates at most one draw per source. The plan depends only on the rows and the seed, not on row order or
    partitioning.

    A null source is treated as a separate source. Documents without words are never sampled. Rows are deduplicated by
    id, and rows with a null id are dropped. If the sources cannot fill the mix, each contributes its allowed maximum.
    Other columns are ignored, texts of any length are counted in full, and empty input returns an empty mix.
    """
    word_counts = select_docs_with_id(docs, "source").select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("long")
        .alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    sizes = materialize(
        deduplicate_by_id(word_counts, "text_hash", "source").drop("text_hash")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if (n_sources := source_sizes.count()) > settings.max_sources:
        raise ValueError(
            f"There are {n_sources} sources, more than max_sources = {settings.max_sources}."
        )
    sources = materialize(_allocate_word_targets(source_sizes, weight, settings))
    n_words = collect_single_row(sources.selectExpr("coalesce(sum(quota), 0)"))[0]

    sizes = sizes.join(
        F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])
    ).drop("source")
    n_shards = max(settings.min_shards, math.ceil(n_words / settings.shard_words))
    draws = _assign_blocks(sizes, settings).join(
        _assign_blocks_to_shards(sources, n_shards, settings.seed),
        ["source_no", "block"],
    )
    sort_key_expr = (
        f"xxhash64({seeded_hash('doc_id', settings.seed, 'place')}, epoch) AS place"
    )
    return MixPlan(
        sizes,
        draws.selectExpr("doc_id", "epoch", "size", "words", "shard", sort_key_expr),
        n_shards,
    )
