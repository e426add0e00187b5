"""Check built-in jobs against hand-computed results on small inputs that include boundary values."""

import json
import math

import pytest

from riskframe.catalogue import JOBS
from riskframe.models.trees import Node
from riskframe.schema import FEATURES, TABLE_SCHEMAS
from riskframe.sources.local import create_local_dataframe
from tests.helpers import NAN, assert_rows_equal, at, make_payment, collect_sorted_rows

# Expected PSI when a 50/50 split shifts entirely into one bin, and when all values move from one bin to another.
HALF_SHIFT_PSI = 0.5 * math.log(2) + (1e-6 - 0.5) * math.log(2e-6)
FULL_SHIFT_PSI = 2 * (1 - 1e-6) * math.log(1e6)


@pytest.fixture
def run(spark, output, configure):
    """Return a function that writes the given rows as Parquet tables and runs a job on them."""
    configure("spark.sql.shuffle.partitions", "2")

    def run_job(job_name, **tables):
        for name, rows in tables.items():
            create_local_dataframe(spark, rows, TABLE_SCHEMAS[name]).coalesce(
                1
            ).write.parquet(f"{output}/{name}.parquet")
        return JOBS[job_name](spark, output)

    return run_job


def make_payments(columns, *rows):
    return [
        make_payment(txn_id, **dict(zip(columns.split(), row)))
        for txn_id, row in enumerate(rows, start=1)
    ]


def make_stump_bundle(name, threshold, *stumps):
    """Build a bundle row of decision stumps, each adding its margin when its feature is at least 1."""
    nodes = [
        node._asdict()
        for tree_no, (feature_no, margin) in enumerate(stumps)
        for node in (
            Node(tree_no, 0, feature_no, 1.0, 1, 2, True, 0.0, 2.0),
            Node(tree_no, 1, -1, 0.0, -1, -1, False, 0.0, 1.0),
            Node(tree_no, 2, -1, 0.0, -1, -1, False, margin, 1.0),
        )
    ]
    return name, threshold, 0.0, 1.0, nodes


def test_table_profile(run):
    rows = make_payments("v2 portfolio_id", (None, 1), (NAN, 2), (0.0, 1), (3.0, 1))
    assert_rows_equal(
        run("table_profile", transactions=rows).filter("n_missing > 0"),
        [("v2", 3, "double", 2, 4, 1, 0.25)],
    )


def test_class_distribution(run):
    result_df = run(
        "class_distribution",
        transactions=make_payments("label", (0,), (0,), (1,), (2,), (None,)),
    )
    assert_rows_equal(
        result_df,
        [(0, 2, 0.4, 1 / 3, 2.0), (1, 1, 0.2, 1 / 3, 2.0), (2, 1, 0.2, 1 / 3, 2.0)],
    )


def test_time_span_is_measured_from_zero(run):
    result_df = run(
        "time_span",
        transactions=make_payments(
            "portfolio_id time_s", (1, 3600.0), (1, 43_200.0), (1, NAN), (2, None)
        ),
    )
    assert_rows_equal(
        result_df, [(1, 2, 3600.0, 43_200.0, 12.0, 0.5), (2, 0, None, None, None, None)]
    )


def test_fraud_rate_by_hour(run):
    rows = make_payments(
        "time_s label",
        (3599.9, 1),
        (3600.0, 0),
        (3600.0, 1),
        (90_000.0, 0),
        (NAN, 0),
        (0.0, 2),
    )
    expected = [(0, 1, 1, 1.0, 0.4), (1, 2, 1, 0.5, 0.4), (25, 1, 0, 0.0, 0.4)]
    assert_rows_equal(run("fraud_rate_by_hour", transactions=rows), expected)


def test_amount_by_class(run):
    rows = make_payments(
        "amount label", (-2.0, 0), (2.0, 0), (6.0, 0), (NAN, 0), (5.0, 1)
    )
    expected = [
        (0, 3, 2.0, 4.0, -2.0, 0.0, 2.0, 4.0, 6.0),
        (1, 1, 5.0, None, *[5.0] * 5),
    ]
    assert_rows_equal(run("amount_by_class", transactions=rows), expected)


def test_box_plot_whiskers_include_fence_values_and_clamp_to_quartiles(run):
    amounts = {0: (-1.01, 2.0, 3.0, 4.0, 7.0), 1: (0.0, 0.0, 0.0, 8.0)}
    rows = make_payments(
        "amount label",
        *((amount, label) for label in amounts for amount in amounts[label]),
    )
    expected = [(0, 2.0, 3.0, 4.0, 2.0, 7.0, 1, 0), (1, 0.0, 0.0, 2.0, 0.0, 2.0, 0, 1)]
    assert_rows_equal(run("amount_box_stats", transactions=rows), expected)


def test_correlation_matrix(run):
    rows = make_payments(
        "v9 amount label", (2.0, 0.0, 0), (2.0, 1.0, 0), (0.0, 1.0, 1), (0.0, 2.0, 1)
    )
    matrix_df = run("correlation_matrix", transactions=rows)
    assert matrix_df.count() == 66
    assert_rows_equal(
        matrix_df.filter("correlation IS NOT NULL AND row_no > col_no"),
        [
            (2, 1, "amount", "v9", -(0.5**0.5)),
            (11, 1, "label", "v9", -1.0),
            (11, 2, "label", "amount", 0.5**0.5),
        ],
    )


def test_class_contrast_clips_outliers_to_outer_bins(run):
    contrast_df = run(
        "class_contrast", transactions=make_payments("v3 label", (0.0, 0), (100.0, 1))
    )
    assert contrast_df.count() == 98
    assert_rows_equal(
        contrast_df.filter("n_values > 0"),
        [("v3", 0, 0, 1.0, 99.0, 1, 0.5), ("v3", 1, 48, 1.0, 99.0, 1, 0.5)],
    )


def test_explanation_sample(run):
    rows = make_payments(
        "time_s label", (NAN, 1), (None, 0), (5.0, 0), (5.0, 1), (0.0, None)
    )
    sorted_rows = collect_sorted_rows(
        run("explanation_sample", transactions=rows),
        "sample_name",
        "position_no",
        "txn_id",
    )
    assert [txn_id for *_, txn_id in sorted_rows] == [4, 1, 3, 2, 3, 4, 1, 2]


def test_weighted_feature_vectors(run):
    rows = make_payments(
        "amount label", (7.0, 0), (7.0, 0), (7.0, 0), (NAN, 1), (7.0, -1)
    )
    vectors_df = run("weighted_feature_vectors", transactions=rows)
    weights_df = vectors_df.selectExpr(
        "features[28]", "ratio_weight", "balanced_weight"
    )
    assert_rows_equal(weights_df, [*[(7.0, 1.0, 2 / 3)] * 3, (None, 3.0, 2.0)])


def test_learning_curve(run):
    rows = make_payments("v1 v2 label", (1.0, 0.0, 0), (1.0, 1.0, 1), (0.0, 0.0, 0))
    bundles = [
        make_stump_bundle("Champion", None, *[(0, 1.0)] * 50, (1, 1.0)),
        make_stump_bundle("Challenger", None, (0, -1.0)),
    ]
    curve_df = run("learning_curve", transactions=rows, model_bundles=bundles)
    assert_rows_equal(
        curve_df,
        [("Champion", 50, 0.5), ("Champion", 51, 1.0), ("Challenger", 1, 1 / 3)],
    )


def test_score_equal_to_default_threshold_is_flagged(run):
    rows = make_payments(
        "portfolio_id v1 v2 label", (1, 1.0, 0.0, 0), (1, 0.0, 1.0, 1), (2, 0.0, 0.0, 0)
    )
    bundles = [
        make_stump_bundle("Champion", None, (0, 1.0)),
        make_stump_bundle("Challenger", 0.6, (1, 1.0)),
    ]
    result_df = run(
        "compare_bundles_by_portfolio", transactions=rows, model_bundles=bundles
    )
    assert_rows_equal(
        result_df,
        [
            (1, 2, 1, 1, 1.0, 0.0, 0.5, 1.0, True),
            (2, 1, 0, 1, 1.0, 0.0, None, None, None),
        ],
    )


def scores(split, *label_score_pairs, fold=None):
    return [(1, 1, split, fold, label, score) for label, score in label_score_pairs]


def test_tied_scores_share_one_pr_curve_point(run):
    curve_df = run(
        "pr_curve",
        holdout_scores=scores(
            "test", (1, 0.9), (1, 0.4), (0, 0.4), (1, NAN), (None, 0.1)
        ),
    )
    assert_rows_equal(
        curve_df.drop("run_id"),
        [
            (0, None, 0, 0, 2, 1, 1.0, 0.0),
            (1, 0.9, 1, 0, 1, 1, 1.0, 0.5),
            (3, 0.4, 2, 1, 0, 0, 2 / 3, 1.0),
        ],
    )


def test_compare_thresholds_uses_lower_threshold_on_cost_tie(run):
    rows = scores("val", (1, 0.9), (1, 0.2), *[(0, 0.3)] * 10) + scores(
        "test", (1, 0.2), (0, 0.5), (0, 0.1)
    )
    comparison_df = run("compare_thresholds", holdout_scores=rows).filter(
        "tuned_threshold = 0.2D"
    )
    expected = [
        ("tn", 1, 1, 0),
        ("fp", 1, 1, 0),
        ("fn", 1, 0, -1),
        ("tp", 0, 1, 1),
        ("cost", 11, 1, -10),
    ]
    assert_rows_equal(comparison_df.drop("run_id", "tuned_threshold"), expected)


def test_run_training_reports(run):
    cv_rows = scores("cv", (1, 0.9), (0, 0.1), fold=1) + scores(
        "cv", (1, 0.1), (0, 0.9), fold=2
    )
    report_df = run(
        "run_training_reports",
        holdout_scores=scores("val", (0, 0.8), (1, 0.6), (0, 0.2)) + cv_rows,
    )
    metrics_df = report_df.select(
        "n_val", "threshold", "avg_precision", "f1", "cv_auprc_mean", "cv_auprc_std"
    )
    assert_rows_equal(metrics_df, [(3, 0.6, 0.5, 2 / 3, 0.75, 0.25)])


def test_psi_ties_preserve_feature_order(run):
    recent_rows = [
        {
            "portfolio_id": 7,
            **dict.fromkeys(FEATURES, 1.0),
            "v20": 1.5,
            "amount": 2.0,
            "v3": None,
        }
    ]
    ranked_df = run(
        "top_drifted_by_portfolio",
        transactions=[make_payment(1)],
        recent_transactions=recent_rows,
    )
    expected = [
        (7, 1, "v20", FULL_SHIFT_PSI, "HIGH"),
        (7, 2, "amount", FULL_SHIFT_PSI, "HIGH"),
    ]
    assert_rows_equal(
        ranked_df, expected + [(7, i + 2, f"v{i}", 0.0, "OK") for i in range(1, 9)]
    )


def test_request_traffic_drift(run):
    instance = [0.0] + [1.0] * 28
    csv_request = (1, at(0), "shop", "text/csv", ",".join(map(str, instance)))
    requests = [
        csv_request,
        csv_request,
        (2, at(0), "shop", "application/json", str(instance)),
        (3, at(0), "bank", "text/csv", "1"),
    ]
    drift_df = run(
        "request_traffic_drift",
        transactions=make_payments("v1", (0.0,), (10.0,)),
        scoring_requests=requests,
    )
    assert_rows_equal(
        drift_df.filter("psi > 0 OR endpoint = 'bank'"),
        [("shop", "v1", 2, HALF_SHIFT_PSI, "HIGH")],
    )


def test_day_with_only_rejected_requests_reports_traffic_but_no_drift(run):
    body = ",".join("0" + "1" * 28)
    requests = [
        (1, at(-1), "shop", "text/csv", f"{body}\n{body}"),
        (2, at(0), "shop", "text/csv", "1"),
    ] * 2
    tables = {
        "transactions": make_payments("v1", (0.0,), (10.0,)),
        "model_bundles": [make_stump_bundle("Champion", None, (0, 1.0))],
    }
    assert_rows_equal(
        run("monitor_served_traffic", scoring_requests=requests, **tables).drop(
            "endpoint"
        ),
        [
            (
                at(-1).date(),
                1,
                0,
                2,
                2,
                HALF_SHIFT_PSI,
                HALF_SHIFT_PSI / 29,
                "v1",
                "alert_sent",
            ),
            (at(0).date(), 1, 1, 0, 0, None, None, None, "none"),
        ],
    )


def test_csv_feed_drift_compares_only_shared_numeric_columns(spark, run, output):
    csv_contents = [
        "x,text,x,only old,blank\n0,a,9,1,\n10,1,9,1,NaN\n5",
        "Class,x,text,blank\n0.5,1,1,3\n,abc,1,",
        "X",
        "",
        "",
        "",
    ]
    files = [
        (i, "feed", f"{i}.CSV", at(i), content)
        for i, content in enumerate(csv_contents)
    ]
    result_df = run(
        "monitor_csv_feeds", csv_files=[*files, (9, "new", "a.csv", at(0), "x\n1")]
    ).drop("folder")
    assert_rows_equal(
        result_df,
        [
            ("x", 2, 1, HALF_SHIFT_PSI, "HIGH", 0.5, "alert_sent"),
            ("blank", 0, 1, 0.0, "OK", 0.5, "alert_sent"),
        ],
    )


def test_metric_point_at_threshold_breaches_three_sliding_windows(run):
    values = [(299, 0.25), (300, 0.1), (600, NAN)]
    points = [
        ("cards", "Risk/Drift", "OverallPSI_Max", value, at(seconds), at(0))
        for seconds, value in values
    ]
    expected = [
        *((at(window_end), 0.25, 1, True) for window_end in (300, 600, 900)),
        (at(1200), 0.1, 0, False),
    ]
    assert_rows_equal(
        run("drift_alarm_windows", metric_points=points).drop("project"), expected
    )


def test_metric_equal_to_minimum_passes(run):
    report = json.dumps(
        {"recall": 0.75, "precision": 0.699, "f1": 1, "avg_precision": "0.9"}
    )
    metrics_df = run(
        "review_metrics", model_versions=[{"model_id": 1, "evaluation_json": report}]
    ).drop("model_id")
    assert_rows_equal(
        metrics_df,
        [
            ("recall", 2, 0.75, 0.75, True),
            ("precision", 3, 0.699, 0.7, False),
            ("f1", 5, 1.0, None, None),
        ],
    )
