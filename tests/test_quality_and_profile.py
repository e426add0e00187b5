"""Edge-case tests for data quality checks and descriptive statistics."""

import pytest

from riskframe.operators import correlations, histograms, profile
from riskframe.operators.assumptions import validate_assumptions
from riskframe.sources.local import create_local_dataframe
from tests.helpers import (
    NAN,
    assert_rows_equal,
    make_payment,
    make_payments_df,
    collect_sorted_rows,
)


def test_amount_buckets_are_right_closed(spark):
    amounts = [
        (0.0, 1),
        (-5.0, 1),
        (NAN, 1),
        (10.0, 1),
        (10.5, 0),
        (1000.5, 0),
        (20.0, 2),
    ]
    rates_df = profile.fraud_rate_by_bucket(
        create_local_dataframe(spark, amounts, "amount DOUBLE, label INT")
    )
    assert collect_sorted_rows(rates_df, "bucket_no", "n_rows", "fraud_rate") == [
        (1, 1, 1.0),
        (2, 1, 0.0),
        (3, 0, None),
        (4, 0, None),
        (5, 0, None),
        (6, 1, 0.0),
    ]


def test_undefined_correlations_are_null_and_rank_last(spark):
    rows = [
        (0.1, None, -1.0, 1.0, 0),
        (0.1, 5.0, -3.0, 3.0, 1),
        (0.1, NAN, -1.0, 1.0, 0),
        (9.0, 9.0, 9.0, 9.0, 2),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "flat DOUBLE, lone DOUBLE, falling DOUBLE, rising DOUBLE, label INT",
    )
    assert_rows_equal(
        correlations.label_correlations(df, ["flat", "lone", "falling", "rising"]),
        [
            ("falling", 3, -1.0, 1),
            ("rising", 3, 1.0, 2),
            ("flat", 3, None, 3),
            ("lone", 1, None, 4),
        ],
    )


def test_histogram_widens_single_value_range_and_includes_max_in_last_bin(spark):
    df = create_local_dataframe(
        spark, [(0.0, 0), (8.0, 0), (None, 0), (3.0, 1)], "x DOUBLE, label INT"
    )
    assert_rows_equal(
        histograms.class_histograms(df, {"x": ("x", 2)}).drop("measure"),
        [
            (0, 0, 0.0, 4.0, 1, 0.125),
            (0, 1, 4.0, 4.0, 1, 0.125),
            (1, 0, 2.5, 0.5, 0, 0.0),
            (1, 1, 3.0, 0.5, 1, 2.0),
        ],
    )


def test_fixed_size_reports_keep_rows_when_all_values_are_null(spark):
    nulls_df = make_payments_df(spark, [{"txn_id": 1, "portfolio_id": 1}])
    assert set(
        collect_sorted_rows(
            profile.feature_ranges(nulls_df), "n_values", "abs_max", "global_min"
        )
    ) == {(0, None, None)}
    assert collect_sorted_rows(profile.percentiles(nulls_df), "amount") == [(None,)] * 7
    assert_rows_equal(profile.outlier_rate(nulls_df), [(None, 1, 0, 0.0)])
    assert_rows_equal(profile.box_stats(nulls_df), [])
    assert_rows_equal(histograms.class_contrast(nulls_df), [])


def test_assumption_fails_when_observed_value_is_null(spark):
    results_df = validate_assumptions(
        make_payments_df(spark, [make_payment(1), make_payment(2)]), model_auprc=None
    )
    assert collect_sorted_rows(
        results_df.filter("observed IS NULL OR holds"), "assumption", "holds"
    ) == [
        ("class_ratio", False),
        ("feature_range", True),
        ("model_auprc", False),
        ("no_nulls", True),
        ("time_signal", False),
    ]
