"""Test data builders and plain-Python reference implementations of the library's Spark computations."""

import math
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from riskframe.schema import FEATURES, TABLE_SCHEMAS
from riskframe.sources.local import create_local_dataframe

NAN = float("nan")
MIDNIGHT = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def plain(value):
    """Normalize a collected value by converting lists to tuples and timestamps to UTC."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df, *columns):
    return sorted(
        map(plain, (df.selectExpr(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _values_match(one, other):
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual, expected = collect_sorted_rows(df), sorted(
        map(plain, expected), key=_sort_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_payment(txn_id, **overrides):
    return {
        "txn_id": txn_id,
        "portfolio_id": 1,
        "time_s": 0.0,
        **dict.fromkeys(FEATURES, 1.0),
        "label": 0,
        **overrides,
    }


def make_random_payments(n_rows, fraud_every=25, seed=0):
    """Generate random payments in which v4 and v14 are the only features that predict fraud."""
    rng, rows = np.random.default_rng(seed), []
    for txn_id in range(1, n_rows + 1):
        label = int(txn_id % fraud_every == 0)
        features = dict(zip(FEATURES, rng.normal(size=len(FEATURES)).round(3).tolist()))
        features |= {
            "v4": features["v4"] + 3 * label,
            "v14": features["v14"] - 4 * label,
        }
        rows.append(
            make_payment(
                txn_id,
                **features | {"amount": round(rng.lognormal(3), 2)},
                time_s=txn_id,
                label=label,
            )
        )
    return rows


def make_payments_df(spark, rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["transactions"])


def confusion_counts_at_threshold(pairs, threshold):
    """Return (tp, fp, fn, tn) for (label, score) pairs at the given threshold."""
    labels, scores = map(np.array, zip(*pairs))
    flagged = scores >= threshold
    return tuple(
        int(np.sum(mask & (labels == label)))
        for mask in (flagged, ~flagged)
        for label in (1, 0)
    )


def average_precision(pairs):
    confusion_counts = [
        confusion_counts_at_threshold(pairs, score)
        for label, score in pairs
        if label == 1
    ]
    return (
        float(np.mean([tp / (tp + fp) for tp, fp, _, _ in confusion_counts]))
        if confusion_counts
        else None
    )


def roc_auc(pairs):
    positives, negatives = (
        np.array([score for label, score in pairs if label == target_label])
        for target_label in (1, 0)
    )
    return (
        float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
        if len(positives) and len(negatives)
        else None
    )


def find_min_cost_threshold(pairs, fn_cost=10, fp_cost=1):
    """Return (cost, threshold) for the cheapest threshold that flags at least one fraud; ties go to the lowest."""
    labels, scores = map(np.array, zip(*pairs))
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return min(
        (
            int(
                fn_cost * np.sum(positives < score)
                + fp_cost * np.sum(negatives >= score)
            ),
            float(score),
        )
        for score in set(scores)
        if score <= positives.max()
    )


def is_missing(value):
    return value is None or math.isnan(value)


def group_nodes_by_tree(nodes):
    trees = {}
    for node in nodes:
        trees.setdefault(node["tree_no"], {})[node["node_no"]] = node
    return list(trees.values())


def expected_tree_output(tree, feature_values, known_features, node_no=0):
    """Return a tree's expected output, following splits on known features and averaging the rest by cover."""
    node = tree[node_no]
    if node["feature_no"] < 0:
        return node["leaf_value"]
    if node["feature_no"] in known_features:
        value = feature_values[node["feature_no"]]
        goes_left = (
            node["missing_left"] if is_missing(value) else value < node["split_at"]
        )
        return expected_tree_output(
            tree,
            feature_values,
            known_features,
            node["left_no" if goes_left else "right_no"],
        )
    children = (node["left_no"], node["right_no"])
    return (
        sum(
            tree[child]["cover"]
            * expected_tree_output(tree, feature_values, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def scale_features(stored_bundle, raw_values):
    amount = (
        None
        if raw_values[-1] is None
        else (raw_values[-1] - stored_bundle["amount_center"])
        / stored_bundle["amount_scale"]
    )
    return [*raw_values[:-1], amount]


def reference_score(trees, feature_values):
    return 1 / (
        1
        + math.exp(
            -sum(
                expected_tree_output(tree, feature_values, range(len(feature_values)))
                for tree in trees
            )
        )
    )


def reference_shapley_values(trees, feature_values):
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    shapley_values = [0.0] * len(feature_values)
    for tree in trees:
        split_features = sorted({node["feature_no"] for node in tree.values()} - {-1})
        subsets = [
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        ]
        subset_outputs = {
            subset: expected_tree_output(tree, feature_values, subset)
            for subset in subsets
        }
        for feature in split_features:
            for subset in (subset for subset in subsets if feature not in subset):
                weight = 1 / (
                    len(split_features)
                    * math.comb(len(split_features) - 1, len(subset))
                )
                shapley_values[feature] += weight * (
                    subset_outputs[subset | {feature}] - subset_outputs[subset]
                )
    return shapley_values
