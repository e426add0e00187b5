"""Tests for feature and label drift detection and the jobs that publish the results."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe.operators import drift
from riskframe.queries.drift import approx_feature_psi
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.tables import read_table
from tests.helpers import NAN, at, collect_sorted_rows

TWO_BIN_PROFILE = drift.BaselineProfile({"x": [2.5]}, {"x": [2, 2]})


def reference_psi(baseline, recent, edges):
    proportions = []
    for values in (baseline.dropna(), recent.dropna()):
        counts = (
            pd.cut(values, [-math.inf, *sorted(set(edges)), math.inf])
            .value_counts(sort=False)
            .to_numpy()
        )
        proportions.append(np.maximum(counts / counts.sum(), 1e-6))
    return float(
        np.sum(
            (proportions[1] - proportions[0]) * np.log(proportions[1] / proportions[0])
        )
    )


def test_psi_uses_right_closed_bins_and_includes_empty_bins(spark):
    groups = {
        "same": [1, 2, 3, 4],
        "on edge": [1, 2, 2.5, 4],
        "high": [3, 4, NAN],
        "blank": [None, NAN],
    }
    recent_df = create_local_dataframe(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name STRING, x DOUBLE",
    )
    profile = drift.fit_baseline(recent_df.where("name = 'same'"), ["x"], bins=2)

    assert profile == TWO_BIN_PROFILE
    assert collect_sorted_rows(
        drift.compute_feature_psi(profile, recent_df, ["name"]),
        "name",
        "n_recent",
        "round(psi, 6)",
        "severity",
    ) == [
        ("blank", 0, 6.907742, "HIGH"),
        ("high", 2, 6.907742, "HIGH"),
        ("on edge", 4, 0.274653, "HIGH"),
        ("same", 4, 0.0, "OK"),
    ]
    assert collect_sorted_rows(
        drift.compute_feature_psi(profile, recent_df.limit(0)),
        "n_recent",
        "round(psi, 6)",
    ) == [(0, 6.907742)]


def test_edge_case_baselines_have_zero_self_psi_and_round_trip(spark, output):
    rng = np.random.default_rng(3)
    columns = {
        "constant": np.full(101, 5.0),
        "blank": np.full(101, NAN),
        "finer than the edges": rng.normal(size=101) * 1e-8,
        "whole.numbers": rng.integers(0, 3, 101),
    }
    baseline_df = spark.createDataFrame(pa.table(columns))
    profile = drift.fit_baseline(baseline_df, list(columns))

    assert (profile.edges["constant"], profile.edges["blank"]) == ([5.0], [])
    assert (
        collect_sorted_rows(drift.compute_feature_psi(profile, baseline_df), "psi")
        == [(0.0,)] * 4
    )
    profile.save(spark, output)
    assert drift.BaselineProfile.load(spark, output) == profile


def test_compares_only_shared_numeric_features(spark):
    common_schema = "txn_id BIGINT, label INT, time_s DOUBLE, note STRING"
    baseline_df = create_local_dataframe(
        spark, [], f"b DOUBLE, a INT, mine DOUBLE, mixed DOUBLE, {common_schema}"
    )
    recent_df = create_local_dataframe(
        spark, [], f"a DOUBLE, b DOUBLE, yours DOUBLE, mixed STRING, {common_schema}"
    )
    assert drift.get_shared_features(baseline_df, recent_df) == ["b", "a"]


def test_severity_boundaries_and_unknown_watched_features(spark):
    psi_df = create_local_dataframe(
        spark, [("a", 0.0999), ("b", 0.10), ("c", 0.25)], "feature STRING, psi DOUBLE"
    )
    assert collect_sorted_rows(psi_df, drift.severity_sql()) == [
        ("HIGH",),
        ("MODERATE",),
        ("OK",),
    ]
    assert collect_sorted_rows(
        drift.filter_watched_features(psi_df, ["c", "unknown", "a"]),
        "feature",
        "priority_no",
    ) == [("a", 3), ("c", 1)]


def test_approx_edges_are_within_rank_error_and_give_exact_psi(spark, tables):
    baseline_pdf, recent_pdf = (
        pd.read_parquet(f"{tables}/{name}.parquet")
        for name in ("transactions", "recent_transactions")
    )
    rows = approx_feature_psi(spark, tables).collect()
    assert len(rows) == 29
    for row in rows:
        values = baseline_pdf[row.feature].dropna()
        assert (row.n_baseline, row.n_recent, len(row.edges)) == (
            len(values),
            recent_pdf[row.feature].count(),
            9,
        )
        for decile, edge in enumerate(row.edges, start=1):
            assert (values < edge).sum() <= (decile / 10 + 0.001) * len(values) + 1
            assert (values <= edge).sum() >= (decile / 10 - 0.001) * len(values) - 1
        assert row.psi == pytest.approx(
            reference_psi(values, recent_pdf[row.feature], row.edges)
        )


def test_approx_psi_keeps_duplicate_decile_edges(spark, tmp_path):
    for name in ("transactions", "recent_transactions"):
        pd.DataFrame({"v1": [1 / 3] * 50, "v2": [NAN] * 50}).to_parquet(
            tmp_path / f"{name}.parquet"
        )
    psi_df = approx_feature_psi(spark, str(tmp_path))
    assert collect_sorted_rows(psi_df, "feature", "edges", "psi") == [
        ("v1", (1 / 3,) * 9, 0.0),
        ("v2", (), 0.0),
    ]


def test_label_drift_at_boundaries_and_without_labels(spark):
    labels_by_day = {
        "doubled": [1, 0],
        "steady": [1, 0, 0, 0, None],
        "halved": [1, *[0] * 7],
        "clean": [0],
        "open": [None],
    }
    recent_df = create_local_dataframe(
        spark,
        [(day, label) for day in labels_by_day for label in labels_by_day[day]],
        "day STRING, label INT",
    )
    drift_by_day = {
        row.day: row
        for row in drift.detect_label_drift(
            recent_df, ["day"], training_rate=0.25
        ).collect()
    }
    assert {day for day, row in drift_by_day.items() if row.drifted} == {
        "doubled",
        "halved",
        "clean",
    }
    assert (
        "25.0000%" in drift_by_day["doubled"].message
        and "50.0000%" in drift_by_day["doubled"].message
    )
    assert collect_sorted_rows(
        drift.detect_label_drift(recent_df.drop("label")), "available", "drifted"
    ) == [(False, False)]
