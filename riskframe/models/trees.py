"""Boosted trees stored as a node table, with vectorized inference over Arrow batches."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Node(NamedTuple):
    """A split, or a leaf if ``feature_no`` is -1. ``cover`` is the training weight that reached the node."""

    tree_no: int
    node_no: int
    feature_no: int
    split_at: float
    left_no: int
    right_no: int
    missing_left: bool
    leaf_value: float
    cover: float

    def goes_left(self, columns: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that take the left branch."""
        values = columns[self.feature_no]
        return (
            ~(values >= self.split_at) if self.missing_left else values < self.split_at
        )


Tree = dict[int, Node]


def unpack_trees(nodes: pa.Table) -> list[Tree]:
    """Convert a node table to an ordered list of trees, each keyed by node number. Node 0 is the root."""
    trees = defaultdict(dict)
    for node in map(
        Node._make, zip(*(nodes[name].to_numpy().tolist() for name in Node._fields))
    ):
        trees[node.tree_no][node.node_no] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def feature_columns(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Convert Arrow feature vectors to one contiguous array per feature, with NaN for missing values."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T
    )


def to_row_lists(columns: np.ndarray) -> pa.Array:
    """Convert column arrays to one Arrow list per row. This is the inverse of ``feature_columns``."""
    return pa.ListArray.from_arrays(
        np.arange(0, columns.size + 1, len(columns), dtype=np.int32), columns.T.ravel()
    )


def _find_leaf_indices(
    tree: Tree, node: Node, columns: np.ndarray, leaf_values: list[float]
) -> np.ndarray:
    """Append the values of the leaves under ``node`` to ``leaf_values`` and return each row's index into that list."""
    if node.feature_no < 0:
        leaf_values.append(node.leaf_value)
        return np.min_scalar_type(len(tree)).type(len(leaf_values) - 1)
    left = _find_leaf_indices(tree, tree[node.left_no], columns, leaf_values)
    right = _find_leaf_indices(tree, tree[node.right_no], columns, leaf_values)
    return right - node.goes_left(columns).view(np.uint8) * (right - left)


def _leaf_values(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each row reaches.

    Every split is evaluated on all rows. This takes more comparisons than per-row traversal, but they are contiguous
    and branchless, which makes it several times faster in NumPy.
    """
    values = []
    leaf_indices = _find_leaf_indices(tree, tree[0], columns, values)
    return np.take(values, leaf_indices)


def staged_margins(
    trees: Sequence[Tree], columns: np.ndarray, stages: Sequence[int]
) -> np.ndarray:
    """Return every row's log-odds from the first ``n`` trees, for each ``n`` in ``stages``."""
    margin = np.zeros(columns.shape[1])
    margins_by_stage = np.zeros((len(stages), len(margin)))
    for n_trees, tree in enumerate(trees[: max(stages)], start=1):
        margin += _leaf_values(tree, columns)
        if n_trees in stages:
            margins_by_stage[stages.index(n_trees)] = margin
    return margins_by_stage
