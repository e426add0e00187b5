"""Split exact quotas across shards using a tree of multivariate hypergeometric draws, in Spark SQL.

Each tree node covers a range of shards and holds, per source, a range of that source's draws. Its left child gets an
exact-size sample without replacement, and its right child gets the remainder. The leaves have the same distribution as
if all blocks had been shuffled together and split into equal shards, but only counts are moved.
"""

from pyspark.sql import DataFrame

from riskframe.session import get_parallelism

# Repartition the nodes each time their count has grown 64-fold.
_LEVELS_PER_STAGE = 6
# Appending to an array copies it, so per-source draws are accumulated in batches.
_SOURCES_PER_BATCH = 256


def _hypergeometric_draw_sql(
    successes: str, total: str, sample_size: str, hash_key: str, result_expr: str
) -> str:
    """Build SQL that samples the number of successes in ``sample_size`` draws from ``total`` items.

    The SQL evaluates to ``result_expr``, which can read the sampled count as ``walk.best.k``. It uses the Gumbel-max
    trick: iterate over the outcomes using the ratio of successive probabilities, and pick the one with the largest
    log-probability plus Gumbel noise. By Hoeffding's bound, the truncated tails have probability below 1e-13.
    """
    mean = f"DOUBLE({sample_size}) * {successes} / greatest({total}, 1)"
    max_deviation = f"4 * sqrt(least({successes}, {sample_size}))"
    min_k = f"greatest(0L, {sample_size} - ({total} - {successes}), floor({mean} - {max_deviation}))"
    max_k = f"least({successes}, {sample_size}, ceil({mean} + {max_deviation}))"
    uniform = f"(shiftrightunsigned(xxhash64({hash_key}, k), 12) + 0.5D) / {1 << 52}"
    ratio = f"DOUBLE({successes} - k) * ({sample_size} - k) / (k + 1) / ({total} - {successes} - {sample_size} + k + 1)"
    return f"""aggregate(
        sequence({min_k}, {max_k}),
        named_struct('log_weight', 0D, 'best', named_struct('merit', DOUBLE('-inf'), 'k', 0L)),
        (walk, k) -> named_struct(
            'log_weight', walk.log_weight + ln({ratio}),
            'best', greatest(walk.best, named_struct('merit', walk.log_weight - ln(-ln({uniform})), 'k', k))),
        walk -> {result_expr})"""


def _left_draws_sql(seed: int) -> str:
    """Build SQL for the number of draws that each of a node's ``shares`` assigns to the left child.

    Sources are sampled sequentially, each conditioned on the previous ones.
    """

    def build_state_sql(
        sample_size: str, total: str, drawn: str = "CAST(array() AS ARRAY<BIGINT>)"
    ) -> str:
        return (
            f"named_struct('wanted', {sample_size}, 'total', {total}, 'drawn', {drawn})"
        )

    state_after_source = build_state_sql(
        "urn.wanted - walk.best.k",
        "urn.total - share.n_draws",
        "array_append(urn.drawn, walk.best.k)",
    )
    hash_key = f"{seed}L, low, high, share.source_no"
    state_after_batch = f"""aggregate(
        slice(shares, place, {_SOURCES_PER_BATCH}),
        {build_state_sql("before.wanted", "before.total")},
        (urn, share) -> {_hypergeometric_draw_sql("share.n_draws", "urn.total", "urn.wanted", hash_key, state_after_source)},
        urn -> {build_state_sql("urn.wanted", "urn.total", "concat(before.drawn, urn.drawn)")})"""
    return f"""aggregate(
        sequence(1, size(shares) + 1, {_SOURCES_PER_BATCH}),
        {build_state_sql("total * (middle - low) DIV (high - low)", "total")},
        (before, place) -> {state_after_batch}).drawn"""


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its children, keeping only sources with nonzero draws. Leaves pass through unchanged."""

    def build_child_sql(low: str, high: str, first_draw: str, n_draws: str) -> str:
        share = f"named_struct('source_no', share.source_no, 'first_draw', {first_draw}, 'n_draws', {n_draws})"
        shares = f"filter(zip_with(shares, lefts, (share, n_left) -> {share}), part -> part.n_draws > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'shares', {shares})"

    left = build_child_sql("low", "middle", "share.first_draw", "n_left")
    right = build_child_sql(
        "middle", "high", "share.first_draw + n_left", "share.n_draws - n_left"
    )
    return (
        nodes.selectExpr(
            "*",
            "(low + high) DIV 2 AS middle",
            "aggregate(shares.n_draws, 0L, (a, b) -> a + b) AS total",
        )
        .selectExpr("*", f"{_left_draws_sql(seed)} AS lefts")
        .selectExpr(f"inline(array({left}, {right}))")
        .filter("low < high")
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``n_blocks`` of each distinct ``source_no`` across the shards. The root holds all sources in one row.

    Returns ``shard``, ``source_no``, and the range (``first_draw``, ``n_draws``) of that source assigned to the shard.
    A source's ranges cover its quota without gaps or overlaps, and shard totals differ by at most one block.
    """
    nodes = quotas.filter("n_blocks > 0").selectExpr(
        "0L AS low",
        f"{int(n_shards)}L AS high",
        "sort_array(collect_list(struct(source_no, 0L AS first_draw, n_blocks AS n_draws))) AS shares",
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, int(seed))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(1 << level, get_parallelism(quotas.sparkSession)), "low"
            )
    return nodes.selectExpr("low AS shard", "inline(shares)")
