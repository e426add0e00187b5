"""Feature drift detection using the population stability index (PSI), and label drift detection on the fraud rate.

The baseline is aggregated once into a profile of bin edges and counts, whose size depends only on the number of
features and bins. Recent data is then compared against it in a single scan that shuffles one row per group and feature.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from riskframe.functions.literals import (
    double_literal,
    double_array_literal,
    names,
    texts,
)
from riskframe.functions.numeric import COMPARISON_DECIMALS, round_for_ranking, present
from riskframe.operators.aggregates import aggregate, unpivot_columns
from riskframe.operators.quantiles import RankedSeries, compute_column_quantiles
from riskframe.schema import ID_COLUMNS
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.outputs import Table

# The model's top features, in descending order of importance.
WATCH_LIST = ("v14", "v4", "v12", "v10", "v11", "v3", "v8", "v16", "v7", "v19")

MODERATE_PSI = 0.10
HIGH_PSI = 0.25
TRAINING_FRAUD_RATE = 0.02

# Lower bound on bin shares and rates, so that the logarithm is defined for empty bins.
MIN_BIN_SHARE = 1e-6

_PROFILE_SCHEMA = (
    "series INT, feature STRING, bin_no INT, lower_edge DOUBLE, upper_edge DOUBLE, "
    "n_baseline BIGINT, baseline_share DOUBLE"
)


@dataclass(frozen=True)
class BaselineProfile:
    """Per-feature baseline histograms: the edges of the right-closed bins and the count in each bin."""

    edges: Mapping[str, Sequence[float]]
    counts: Mapping[str, Sequence[int]]

    @property
    def features(self) -> list[str]:
        """The profiled feature names, in baseline order."""
        return list(self.edges)

    def restricted_to(self, columns: Sequence[str]) -> "BaselineProfile":
        """Return a profile containing only the features listed in ``columns``."""
        selected = [feature for feature in self.edges if feature in columns]
        return BaselineProfile(
            {name: self.edges[name] for name in selected},
            {name: self.counts[name] for name in selected},
        )

    def shares(self, feature: str) -> list[float]:
        """Return the fraction of values in each bin. If the feature has no values, the first bin gets a share of 1."""
        counts = self.counts[feature]
        total = sum(counts)
        return [
            count / total if total else float(bin_no == 0)
            for bin_no, count in enumerate(counts)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature and bin. The unbounded outer edges are null."""
        rows = [
            (
                feature_index,
                feature,
                bin_no,
                *bounds,
                self.counts[feature][bin_no],
                self.shares(feature)[bin_no],
            )
            for feature_index, feature in enumerate(self.edges)
            for bin_no, bounds in enumerate(
                pairwise([None, *self.edges[feature], None])
            )
        ]
        return create_local_dataframe(spark, rows, _PROFILE_SCHEMA)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the profile so that later drift checks do not need the baseline data."""
        Table(spark, directory, "baseline_profile", _PROFILE_SCHEMA).overwrite(
            self.to_frame(spark).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "BaselineProfile":
        """Load a profile written by ``save``."""
        rows = sorted(
            Table(spark, directory, "baseline_profile", _PROFILE_SCHEMA)
            .require()
            .collect()
        )
        bins = {
            feature: list(group)
            for feature, group in groupby(rows, key=lambda row: row.feature)
        }
        return cls(
            {
                feature: [row.upper_edge for row in group[:-1]]
                for feature, group in bins.items()
            },
            {
                feature: [row.n_baseline for row in group]
                for feature, group in bins.items()
            },
        )


def get_shared_features(baseline: DataFrame, recent: DataFrame) -> list[str]:
    """Return the numeric columns common to both DataFrames, in baseline order, excluding label, time and ID columns."""

    def get_numeric_columns(df: DataFrame) -> list[str]:
        return [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]

    candidates = set(get_numeric_columns(recent)) - {"label", "time_s", *ID_COLUMNS}
    return [column for column in get_numeric_columns(baseline) if column in candidates]


def _compute_bin_edges(
    ranked: RankedSeries, probabilities: Sequence[float], estimated: bool
) -> list[float]:
    """Return the distinct exact quantiles or, if ``estimated``, one observed value per probability.

    A duplicate edge only adds an empty bin.
    """
    if not ranked.count:
        return []
    if estimated:
        return [ranked.lower_quantile(probability) for probability in probabilities]
    return sorted(
        {
            round(ranked.quantile(probability), COMPARISON_DECIMALS)
            for probability in probabilities
        }
    )


def fit_baseline(
    baseline: DataFrame,
    features: Sequence[str],
    bins: int = 10,
    rank_error: float = 0.0,
) -> BaselineProfile:
    """Fit quantile bins for each feature. A positive ``rank_error`` makes the edges approximate; counts stay exact."""
    if bins < 2:
        raise ValueError(f"Drift needs at least two bins: {bins}")
    probabilities = [i / bins for i in range(1, bins)]
    edges, counts = {}, {}
    for feature, ranked in compute_column_quantiles(
        baseline, features, probabilities, rank_error
    ).items():
        edges[feature] = _compute_bin_edges(
            ranked, probabilities, estimated=rank_error > 0
        )
        cumulative_counts = [ranked.count_at_most(edge) for edge in edges[feature]]
        if None not in cumulative_counts:
            counts[feature] = [
                end - start
                for start, end in pairwise([0, *cumulative_counts, ranked.count])
            ]

    # The quantile search also yields each edge's rank, unless rounding moved the edge past a neighbouring value.
    # Those features need an extra scan to count their bins.
    uncounted_features = [feature for feature in features if feature not in counts]
    if uncounted_features:
        for row in _compute_bin_counts(
            baseline, {feature: edges[feature] for feature in uncounted_features}
        ).collect():
            feature = uncounted_features[row.series]
            counts[feature] = row.counts[: len(edges[feature]) + 1]
    return BaselineProfile(edges, counts)


def _max_bin_count(edges: Mapping[str, Sequence[float]]) -> int:
    return max(map(len, edges.values()), default=0) + 1


def _padded_array_sql(
    lists: Sequence[Sequence[float]], width: int, fill_value: float
) -> str:
    """Flatten the lists into a SQL array literal, padded so that list ``series`` starts at offset ``series * width``."""
    return double_array_literal(
        [
            *(
                value
                for values in lists
                for value in [*values, *[fill_value] * (width - len(values))]
            ),
            fill_value,
        ]
    )


def _compute_bin_counts(
    df: DataFrame, edges: Mapping[str, Sequence[float]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values`` and per-bin ``counts`` and ``shares`` for each group and feature, padded with empty bins."""
    width = _max_bin_count(edges)
    unpivoted = unpivot_columns(df, list(edges), keep=by)
    if not by:
        # Add a null placeholder per feature so that ungrouped output has a row for each, even if the input is empty.
        unpivoted = unpivoted.union(
            df.sparkSession.range(0, len(edges), 1, 1).selectExpr(
                "INT(id)", "DOUBLE(NULL)"
            )
        )
    upper_edges_sql = _padded_array_sql(list(edges.values()), width, math.inf)
    cumulative_count_exprs = [
        f"count_if(value <= {upper_edges_sql}[series * {width} + {bin_no}])"
        for bin_no in range(width - 1)
    ]
    return (
        aggregate(
            unpivoted,
            [*by, "series"],
            "count(value) AS n_values",
            f"array({', '.join(['0L', *cumulative_count_exprs])}) AS starts",
        )
        .selectExpr(
            "*",
            "transform(starts, (at, bin) -> coalesce(get(starts, bin + 1), n_values) - at) AS counts",
        )
        .selectExpr(
            "*",
            "transform(counts, (n, bin) -> coalesce(try_divide(n, n_values), INT(bin = 0))) AS shares",
        )
    )


def compute_bin_shares(profile: BaselineProfile, recent: DataFrame) -> DataFrame:
    """Return baseline and recent counts and shares for each feature and bin, including empty bins."""
    recent_bins = (
        _compute_bin_counts(recent, profile.edges)
        .selectExpr("series", "shares", "posexplode(counts) AS (bin_no, n_recent)")
        .selectExpr("series", "bin_no", "n_recent", "shares[bin_no] AS recent_share")
    )
    return recent_bins.join(
        profile.to_frame(recent.sparkSession), ["series", "bin_no"]
    ).select(
        "feature",
        "bin_no",
        "lower_edge",
        "upper_edge",
        "n_baseline",
        "n_recent",
        "baseline_share",
        "recent_share",
    )


def severity_sql(psi: str = "psi") -> str:
    """Return SQL that classifies a PSI value as OK, MODERATE or HIGH."""
    return (
        f"CASE WHEN {psi} < {double_literal(MODERATE_PSI)} THEN 'OK' "
        f"WHEN {psi} < {double_literal(HIGH_PSI)} THEN 'MODERATE' ELSE 'HIGH' END"
    )


def compute_feature_psi(
    profile: BaselineProfile, recent: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute PSI and severity per group and feature. ``series`` is the feature's index in the profile.

    ``recent`` may be a streaming DataFrame if there is at least one ``by`` column.
    """
    features = profile.features
    width = _max_bin_count(profile.edges)
    clipped_shares = [
        [max(share, MIN_BIN_SHARE) for share in profile.shares(feature)]
        for feature in features
    ]
    expected_shares_sql = _padded_array_sql(clipped_shares, width, MIN_BIN_SHARE)
    psi_terms_sql = (
        f"zip_with(transform(shares, share -> greatest(share, {double_literal(MIN_BIN_SHARE)})), "
        f"slice({expected_shares_sql}, series * {width} + 1, {width}), (a, e) -> (a - e) * ln(a / e))"
    )
    edges_sql = _padded_array_sql(
        [profile.edges[feature] for feature in features], width, math.inf
    )
    baseline_totals_sql = _padded_array_sql(
        [[sum(profile.counts[feature])] for feature in features], 1, 0
    )
    return (
        _compute_bin_counts(recent, profile.edges, by)
        .selectExpr(
            *by,
            "series",
            f"{texts(features)}[series] AS feature",
            f"BIGINT({baseline_totals_sql}[series]) AS n_baseline",
            "n_values AS n_recent",
            f"array_remove(slice({edges_sql}, series * {width} + 1, {width}), {double_literal(math.inf)}) AS edges",
            f"aggregate({psi_terms_sql}, 0D, (total, term) -> total + term) AS psi",
        )
        .selectExpr("*", f"{severity_sql()} AS severity")
    )


def get_top_drifted_features(
    feature_psi: DataFrame, by: Sequence[str] = (), top: int = 10
) -> DataFrame:
    """Return the ``top`` features by PSI in each group, ranked by ``rank_no``. Ties keep baseline order."""
    partition_clause = f"PARTITION BY {names(by)}" if by else ""
    ranked = feature_psi.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {round_for_ranking('psi')} DESC, series) AS rank_no",
    )
    return ranked.filter(f"rank_no <= {top}")


def filter_watched_features(
    feature_psi: DataFrame, watch_list: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Keep the features in ``watch_list`` and add their 1-based position as ``priority_no``. Unknown names are ignored."""
    with_priority = feature_psi.selectExpr(
        "*", f"INT(array_position({texts(watch_list)}, feature)) AS priority_no"
    )
    return with_priority.filter("priority_no > 0")


def detect_label_drift(
    recent: DataFrame,
    by: Sequence[str] = (),
    training_rate: float = TRAINING_FRAUD_RATE,
    multiplier: float = 2.0,
    weight: str = "1L",
) -> DataFrame:
    """Check whether the fraud rate of labelled rows differs from the training rate by a factor of ``multiplier`` or more.

    Unlabelled rows never trigger drift, and ``available`` is false if there is no label column. ``weight`` is a SQL
    expression for the number of payments each row represents.
    """
    has_label_column = "label" in recent.columns
    label_sql = present("label") if has_label_column else double_literal(None)
    drift_condition = f"(rate_ratio >= {double_literal(multiplier)} OR rate_ratio <= {double_literal(1 / multiplier)}) IS TRUE"
    no_labels_message = (
        "unknown, as no payment is labelled yet"
        if has_label_column
        else "unavailable, as there is no label column"
    )
    formatted_rate_sql = f"IF(n_labelled = 0, '{no_labels_message}', format_string('%.4f%%', 100 * recent_fraud_rate))"
    n_labelled_sql = f"coalesce(sum(IF({label_sql} IS NULL, 0, {weight})), 0)"
    fraud_rate_sql = f"try_divide(sum({label_sql} * {weight}), {n_labelled_sql})"
    return aggregate(
        recent,
        by,
        f"coalesce(sum({weight}), 0) AS n_rows",
        f"{n_labelled_sql} AS n_labelled",
        f"{fraud_rate_sql} AS recent_fraud_rate",
        f"{fraud_rate_sql} / {double_literal(max(training_rate, MIN_BIN_SHARE))} AS rate_ratio",
    ).selectExpr(
        "*",
        f"{drift_condition} AS drifted",
        f"IF({drift_condition}, 'HIGH', 'OK') AS severity",
        f"concat('The fraud rate was {training_rate:.4%} in training and is now ', {formatted_rate_sql}) AS message",
        f"{has_label_column} AS available",
    )
