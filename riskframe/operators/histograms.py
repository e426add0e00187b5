"""Equal-width density histograms for comparing fraudulent and legitimate payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import COMPARISON_DECIMALS, clipped, present
from riskframe.operators.aggregates import aggregate, unpivot_columns
from riskframe.operators.correlations import (
    CANDIDATE_COLUMNS,
    rank_by_label_correlation,
)
from riskframe.operators.prepare import AMOUNT_CAP, filter_labelled
from riskframe.operators.quantiles import compute_column_quantiles
from riskframe.sources.local import create_local_dataframe

# SQL expression and bin count for each default measure of ``class_histograms``.
HISTOGRAM_SPECS = {
    "time": (present("time_s"), 60),
    "capped_amount": (clipped(present("amount"), high=AMOUNT_CAP), 80),
    "log_amount": (f"log1p({present('amount')})", 60),
}

_AXIS_SCHEMA = "series INT, label INT, name STRING, low DOUBLE, high DOUBLE, bins INT"


def _compute_densities(values_df: DataFrame, axes: Sequence[tuple]) -> DataFrame:
    """Compute bin densities of long-format values per series and label, including empty bins.

    Values are clipped to the range of their axis.
    """
    keys = ["series", "label"]
    axes = F.broadcast(
        create_local_dataframe(values_df.sparkSession, axes, _AXIS_SCHEMA)
    )
    bin_position_expr = (
        "(least(greatest(value, low), high) - low) * bins / (high - low)"
    )
    joined_df = values_df.filter("value IS NOT NULL").join(axes, keys)
    binned_df = joined_df.selectExpr(
        *keys, f"INT(least(floor({bin_position_expr}), bins - 1)) AS bin_no", "1 AS hit"
    ).unionByName(
        axes.selectExpr(*keys, "explode(sequence(0, bins - 1)) AS bin_no", "0 AS hit")
    )
    return (
        aggregate(binned_df, [*keys, "bin_no"], "sum(hit) AS n_values")
        .join(axes, keys)
        .selectExpr(
            "*",
            "(high - low) / bins AS width",
            "sum(n_values) OVER (PARTITION BY series, label) AS total",
        )
        .selectExpr("*", "try_divide(n_values, total * width) AS density")
    )


def class_histograms(
    payments: DataFrame, measures: dict[str, tuple[str, int]] = HISTOGRAM_SPECS
) -> DataFrame:
    """Compute a density histogram (total area 1) for each measure and class, over that class's own range."""
    measure_names = list(measures)
    measures_df = filter_labelled(payments).selectExpr(
        "label", *(f"{expr} AS {name}" for name, (expr, _) in measures.items())
    )
    values_df = unpivot_columns(measures_df, measure_names, keep=["label"]).filter(
        "value IS NOT NULL"
    )
    axes = []
    for series, label, low, high in aggregate(
        values_df, ["series", "label"], "min(value)", "max(value)"
    ).collect():
        padding = 0.5 if low == high else 0.0
        axes.append(
            (
                series,
                label,
                measure_names[series],
                low - padding,
                high + padding,
                measures[measure_names[series]][1],
            )
        )
    return _compute_densities(values_df, axes).selectExpr(
        "name AS measure",
        "label",
        "bin_no",
        "low + bin_no * width AS bin_start",
        "width AS bin_width",
        "n_values",
        "density",
    )


def class_contrast(
    payments: DataFrame,
    columns: Sequence[str] = CANDIDATE_COLUMNS,
    top: int = 8,
    bins: int = 49,
    shares: tuple[float, float] = (0.01, 0.99),
) -> DataFrame:
    """Compute per-class density histograms for the ``top`` columns most correlated with the label.

    Both classes use the same bins, which span the range between the two quantiles given by ``shares``.
    """
    labelled_df = filter_labelled(payments)
    top_columns = list(rank_by_label_correlation(labelled_df, columns))[:top]
    axes = []
    for series, (column, summary) in enumerate(
        compute_column_quantiles(labelled_df, top_columns, shares).items()
    ):
        if summary.count:
            low, high = (
                round(summary.quantile(probability), COMPARISON_DECIMALS)
                for probability in shares
            )
            axes += [
                (series, label, column, low, high, bins)
                for label in (0, 1)
                if low < high
            ]
    return _compute_densities(
        unpivot_columns(labelled_df, top_columns, keep=["label"]), axes
    ).selectExpr(
        "name AS feature",
        "label",
        "bin_no",
        "low AS range_low",
        "high AS range_high",
        "n_values",
        "density",
    )
