"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Both steps reconnect a node's neighbours to the smallest node in its neighbourhood. They never increase the edge count,
need only a per-node minimum, and converge in a logarithmic number of iterations even on long chains.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.llm.frames import with_group_aggregates
from riskframe.session import compute_task_count
from riskframe.sources.local import collect_single_row
from riskframe.sources.storage import materialize

_EDGES_PER_TASK = (100_000, 2_000_000)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "root", {"smallest": ("min", "least(node, root)")}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("root > node")
        .selectExpr("root AS node", "smallest AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    rewired_df = _with_min_neighbour(edges).selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return rewired_df.distinct()


def _edge_stats(edges: DataFrame) -> Row:
    """Return ``n_edges`` and the convergence flag ``are_stars``: every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("degree"))
    )
    are_stars = "count_if(smallest < node AND degree > 1) = 0 AS are_stars"
    return collect_single_row(
        nodes_df.selectExpr("sum(degree) DIV 2 AS n_edges", are_stars)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest id in its component as ``root``.

    Root nodes have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented_df = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = materialize(oriented_df.filter("node > root").distinct())
    while not (stats := _edge_stats(edges)).are_stars:
        n_tasks = compute_task_count(
            edges.sparkSession, stats.n_edges, *_EDGES_PER_TASK
        )
        for step in (_large_star, _small_star):
            edges = materialize(step(edges).coalesce(n_tasks))
    return edges
