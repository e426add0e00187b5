"""Tests for curves, ranking metrics, threshold search and evaluation against hand-computed and brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from riskframe.operators import curves, evaluation, score_summaries
from riskframe.operators.curves import MisclassificationCosts
from riskframe.queries import holdouts
from riskframe.sources.local import create_local_dataframe
from tests.helpers import (
    NAN,
    assert_rows_equal,
    average_precision,
    find_min_cost_threshold,
    confusion_counts_at_threshold,
    is_missing,
    roc_auc,
    read_parquet_rows,
)

LABEL_SCORE_PAIRS = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
INVALID_ROWS = [(None, 0.9), (2, 0.9), (1, None), (1, NAN)]


def make_scores_df(spark, **runs):
    rows = [(run, *pair) for run, pairs in runs.items() for pair in pairs]
    return create_local_dataframe(spark, rows, "run STRING, label INT, score DOUBLE")


@pytest.fixture(scope="module")
def awkward_runs():
    rng = np.random.default_rng(2)
    labels = (rng.random(2500) < 0.08).astype(int)
    signal = rng.normal(size=2500) + 2 * labels
    distributions = {
        "ordinary": 1 / (1 + np.exp(3 - 2 * signal)),
        "tied": np.round(1 / (1 + np.exp(-signal)), 1),
        "vanishing": np.exp(signal) * 1e-40,
        "narrow": 0.5 + signal * 1e-9,
        "coarse": 0.5 + signal * 5e-3,
    }
    return {
        name: list(zip(labels.tolist(), scores.tolist()))
        for name, scores in distributions.items()
    }


def test_ranking_metrics_match_hand_computed_values(spark):
    scores_df = make_scores_df(
        spark,
        plain=LABEL_SCORE_PAIRS + INVALID_ROWS,
        constant=[(0, 0.5), (0, 0.5), (0, 0.5), (1, 0.5)],
        signed=[(1, 0.0), (0, -0.0), (0, -3.0)],
        no_fraud=[(0, 0.2)],
        all_fraud=[(1, 0.2)],
        unusable=INVALID_ROWS,
    )
    assert_rows_equal(
        curves.compute_ranking_metrics(scores_df, ["run"]),
        [
            ("plain", 4, 2, 5 / 6, 0.75),
            ("constant", 4, 1, 0.25, 0.5),
            ("signed", 3, 1, 0.5, 0.75),
            ("no_fraud", 1, 0, None, None),
            ("all_fraud", 1, 1, 1.0, None),
        ],
    )


def test_exact_operators_match_brute_force(spark, awkward_runs):
    scores_df = make_scores_df(spark, **awkward_runs)
    costs = MisclassificationCosts(7, 2)
    assert_rows_equal(
        curves.compute_ranking_metrics(scores_df, ["run"]).select(
            "run", "avg_precision", "roc_auc"
        ),
        [
            (run, average_precision(pairs), roc_auc(pairs))
            for run, pairs in awkward_runs.items()
        ],
    )
    thresholds = curves.optimal_threshold(scores_df, ["run"], costs).collect()
    assert {row.run: (row.business_cost, row.threshold) for row in thresholds} == {
        run: find_min_cost_threshold(pairs, 7, 2) for run, pairs in awkward_runs.items()
    }


def test_optimal_threshold_picks_lowest_on_tie_and_is_empty_without_fraud(spark):
    threshold_df = curves.optimal_threshold(
        make_scores_df(spark, only=LABEL_SCORE_PAIRS),
        costs=MisclassificationCosts(1, 1),
    )
    assert_rows_equal(threshold_df, [(0.35, 0, 1, 1.0, 2 / 3, 1.0)])
    assert_rows_equal(
        curves.optimal_threshold(make_scores_df(spark, only=[(0, 0.3)])), []
    )


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    scores_df = make_scores_df(
        spark,
        only=[
            (1, 0.9),
            (1, 0.8),
            (1, 0.7),
            (0, 0.6),
            (0, 0.5),
            (0, 0.4),
            (0, 0.4),
            (0, 0.1),
        ],
    )
    assert_rows_equal(
        curves.roc_curve(scores_df).select("threshold"),
        [(None,), (0.9,), (0.7,), (0.5,), (0.4,), (0.1,)],
    )
    assert curves.roc_curve(scores_df, drop_intermediate=False).count() == 8


def assert_estimated_areas(estimates, runs):
    assert set(estimates) == set(runs)
    for run, pairs in runs.items():
        assert (estimates[run].n_rows, estimates[run].n_fraud) == (
            len(pairs),
            sum(label for label, _ in pairs),
        )
        assert estimates[run].avg_precision == pytest.approx(
            average_precision(pairs), abs=0.005
        )
        assert estimates[run].roc_auc == pytest.approx(roc_auc(pairs), abs=0.005)


def assert_estimated_thresholds(estimates, runs):
    assert set(estimates) == {
        run for run, pairs in runs.items() if any(label for label, _ in pairs)
    }
    for run, estimate in estimates.items():
        tp, fp, fn, _ = confusion_counts_at_threshold(runs[run], estimate.threshold)
        assert tp > 0
        assert (estimate.fn, estimate.fp, estimate.business_cost) == (
            fn,
            fp,
            10 * fn + fp,
        )
        assert (
            estimate.business_cost <= 1.01 * find_min_cost_threshold(runs[run])[0] + 1
        )


def test_histogram_estimates_are_within_tolerance_on_clustered_scores(
    spark, awkward_runs
):
    scores_df = make_scores_df(spark, **awkward_runs).replace("narrow", None)
    awkward_runs = {
        None if run == "narrow" else run: pairs for run, pairs in awkward_runs.items()
    }
    metrics = score_summaries.approx_ranking_metrics(scores_df, ["run"]).collect()
    assert_estimated_areas({row.run: row for row in metrics}, awkward_runs)
    thresholds = score_summaries.approx_optimal_threshold(scores_df, ["run"]).collect()
    assert_estimated_thresholds({row.run: row for row in thresholds}, awkward_runs)


def test_histogram_estimates_are_within_tolerance_on_stored_runs(spark, tables):
    runs = defaultdict(list)
    for row in read_parquet_rows(tables, "holdout_scores"):
        if row["label"] in (0, 1) and not is_missing(row["score"]):
            runs[row["run_id"], row["split"]].append((row["label"], row["score"]))
    metrics = holdouts.approx_ranking_metrics(spark, tables).collect()
    assert_estimated_areas({(row.run_id, row.split): row for row in metrics}, runs)
    assert_estimated_thresholds(
        {
            row.run_id: row
            for row in holdouts.approx_optimal_threshold(spark, tables).collect()
        },
        {run: pairs for (run, split), pairs in runs.items() if split == "val"},
    )


def test_threshold_tuning_handles_null_group_key(spark):
    scores_df = make_scores_df(spark, unnamed=LABEL_SCORE_PAIRS).replace(
        "unnamed", None
    )
    assert_rows_equal(
        evaluation.tune_and_evaluate(scores_df, scores_df, ["run"]).select(
            "run", "threshold_used"
        ),
        [(None, 0.35)],
    )


def test_fraud_metrics_are_zero_without_positive_predictions(spark):
    counts_df = evaluation.compute_confusion_counts(
        make_scores_df(spark, only=LABEL_SCORE_PAIRS), threshold=0.9
    )
    assert_rows_equal(
        evaluation.build_classification_report(counts_df),
        [
            ("legitimate", 0.5, 1.0, 2 / 3, 2, 0.5),
            ("fraud", 0.0, 0.0, 0.0, 2, 0.5),
            ("macro_avg", 0.25, 0.5, 1 / 3, 4, 0.5),
            ("weighted_avg", 0.25, 0.5, 1 / 3, 4, 0.5),
        ],
    )
