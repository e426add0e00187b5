"""Test per-source targets, the distribution of quota splits, and the mixed corpus."""

import math
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.hypergeometric import split_quotas
from riskframe.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix_sources,
    weights_by_source,
)
from riskframe.llm.queries import source_mix
from riskframe.sources.local import create_local_dataframe
from tests.helpers import collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

SMALL_MIX_SETTINGS = MixSettings(block_words=40, min_shards=3)


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source in weights
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_meets_targets(usage, rows):
    sources = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(sizes)
    assert [row[:2] for row in usage] == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for doc_id, doc_size, source_size, target, n_sampled, shards in usage:
        assert bool(shards) == (n_sampled > 0)
        assert (source_size, target) == (
            sizes[sources[doc_id]],
            pytest.approx(targets[sources[doc_id]]),
        )
        epochs = round(target) / max(source_size, 1)
        assert (
            math.floor(epochs) * doc_size
            <= n_sampled
            <= math.ceil(epochs) * doc_size
            <= 3 * doc_size
        )
        sampled_words[sources[doc_id]] += n_sampled
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_sources_meet_targets_regardless_of_row_order(spark):
    sources = ["hot"] * 12 + ["Z", "￿", "😀", None, "hot", "a", "a", "a"]
    rows = [(n, generate_text(5 + n * 7 % 50, n), sources[n % 20]) for n in range(80)]
    rows += [
        *((100 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (200, None, "wordless"),
    ]
    mixes = [
        mix_sources(
            documents(spark, input_rows, n_partitions),
            cycling_weights(1, 2, 3),
            SMALL_MIX_SETTINGS,
        )
        for input_rows, n_partitions in (
            (rows, 1),
            ([*rows[::-1], rows[0], (None, "no id", "a")], 3),
        )
    ]
    assert_meets_targets(collect_sorted_rows(mixes[1].usage()), rows)
    assert collect_sorted_rows(mixes[0].draws) == collect_sorted_rows(mixes[1].draws)


def test_mix_repeats_truncates_and_drops_documents(spark):
    docs = documents(
        spark, [(1, " a\tb  c d ", "up"), (2, "e f g h i j", "none"), (3, "k l", None)]
    )
    mixed_df = mix_sources(
        docs, weights_by_source({"up": 5, None: 1}), SMALL_MIX_SETTINGS
    ).documents(docs)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id", "text") == [
        (1, " a\tb"),
        (1, " a\tb  c d "),
        (1, " a\tb  c d "),
        (3, "k l"),
    ]


def test_partitions_match_shard_assignments(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(30, n), "hot" if n % 3 else f"source {n % 4}")
            for n in range(90)
        ],
    )
    mix = mix_sources(
        docs,
        cycling_weights(1, 2, 3),
        MixSettings(block_words=40, shard_words=400, min_shards=1),
    )
    assignments = collect_sorted_rows(
        mix.documents(docs), "doc_id", "spark_partition_id()"
    )
    assert assignments == collect_sorted_rows(mix.usage(), "doc_id", "explode(shards)")
    sizes = Counter(shard for _, shard in assignments)
    assert len(sizes) == mix.n_shards == 7 and max(sizes.values()) < 1.5 * min(
        sizes.values()
    )


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="3 sources"):
        mix_sources(
            documents(spark, [(n, "a", str(n)) for n in range(3)]),
            cycling_weights(1),
            MixSettings(max_sources=2),
        )


def test_split_quotas_yields_contiguous_ranges_with_hypergeometric_variance(spark):
    quotas, n_shards = [20_000, 0, 9000, 1003, 1], 300
    quotas_df = create_local_dataframe(
        spark, enumerate(quotas), "source_no INT, n_blocks BIGINT"
    )
    counts = np.zeros((n_shards, len(quotas)), int)
    for shard, source_no, first_draw, n_draws in collect_sorted_rows(
        split_quotas(quotas_df, n_shards, seed=1)
    ):
        assert first_draw == counts[:, source_no].sum()
        counts[shard, source_no] = n_draws
    assert counts.sum(axis=0).tolist() == quotas
    assert set(counts.sum(axis=1)) == {100, 101}
    proportions = np.array(quotas) / sum(quotas)
    assert counts.var(axis=0) == pytest.approx(
        100 * proportions * (1 - proportions), rel=0.25
    )


def test_split_quotas_yields_contiguous_ranges_for_many_sources(spark):
    quotas_df = spark.range(20_000).selectExpr(
        "INT(2 * id) AS source_no", "IF(id = 700, 15000, id % 4) AS n_blocks"
    )
    draws_by_source = Counter()
    draws_by_shard = Counter()
    for shard, source_no, first_draw, n_draws in collect_sorted_rows(
        split_quotas(quotas_df, 100, seed=1)
    ):
        assert first_draw == draws_by_source[source_no] and n_draws > 0
        draws_by_source[source_no] += n_draws
        draws_by_shard[shard] += n_draws
    assert draws_by_source == Counter(dict(collect_sorted_rows(quotas_df)))
    assert draws_by_shard == dict.fromkeys(range(100), 450)


def test_source_mix_query_meets_targets_without_python_udfs(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(tiny_tables, "documents")
    ]
    result = source_mix(spark, tiny_tables)
    assert_meets_targets(collect_sorted_rows(result), rows)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
