"""Centring and scaling for one column. MLlib's ``RobustScaler`` neither interpolates nor computes exact quartiles."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.literals import double_literal
from riskframe.functions.numeric import round_for_ranking, present
from riskframe.operators.quantiles import compute_quantiles
from riskframe.sources.local import create_local_dataframe, collect_single_row
from riskframe.sources.outputs import JsonTable

_SCALER_SCHEMA = "scaler STRING, column STRING, center DOUBLE, scale DOUBLE"


@dataclass(frozen=True)
class Scaler:
    """A fitted ``(x - center) / scale`` transform. The defaults give the identity transform."""

    column: str = "amount"
    center: float = 0.0
    scale: float = 1.0

    @property
    def sql(self) -> str:
        """SQL expression for the scaled value; null if the input value is missing."""
        return f"({present(self.column)} - {double_literal(self.center)}) / {double_literal(self.scale)}"

    def transform(
        self, frame: DataFrame, output_column: str | None = None
    ) -> DataFrame:
        """Scale the column in place or into ``output_column``. Return the input unchanged if the column is absent."""
        return (
            frame.withColumn(output_column or self.column, F.expr(self.sql))
            if self.column in frame.columns
            else frame
        )

    def invert(self, frame: DataFrame) -> DataFrame:
        """Convert a scaled column back to its original units, rounding so that round amounts are recovered exactly."""
        unscaled_sql = round_for_ranking(
            f"{present(self.column)} * {double_literal(self.scale)} + {double_literal(self.center)}"
        )
        return (
            frame.withColumn(self.column, F.expr(unscaled_sql))
            if self.column in frame.columns
            else frame
        )


def fit_robust(frame: DataFrame, column: str = "amount") -> Scaler:
    """Fit a scaler that centres on the median and divides by the interquartile range, or by 1 if that is 0."""
    q1, median, q3 = compute_quantiles(frame, column, (0.25, 0.5, 0.75))
    return (
        Scaler(column) if median is None else Scaler(column, median, (q3 - q1) or 1.0)
    )


def fit_standard(frame: DataFrame, column: str = "amount") -> Scaler:
    """Fit a scaler that centres on the mean and divides by the population standard deviation, or by 1 if that is 0."""
    return _build_standard_scaler(column, _compute_moments(frame, column))


def _compute_moments(frame: DataFrame, column: str) -> Row:
    # Floating-point error can give a constant column a slightly wrong mean and a tiny nonzero standard deviation.
    has_variance = "min(x) < max(x)"
    return collect_single_row(
        frame.selectExpr(f"{present(column)} AS x").selectExpr(
            "min(x) AS low",
            "max(x) AS high",
            f"IF({has_variance}, avg(x), min(x)) AS mean",
            f"stddev_pop(x) * INT({has_variance}) AS population_std",
            f"stddev_samp(x) * INT({has_variance}) AS sample_std",
        )
    )


def _build_standard_scaler(column: str, moments: Row) -> Scaler:
    return Scaler(column, moments.mean or 0.0, moments.population_std or 1.0)


def compare_scalers(frame: DataFrame, column: str = "amount") -> DataFrame:
    """Return the min, max and standard deviation of the raw, robust-scaled and standardised values.

    The raw row uses the sample standard deviation; the scaled rows use the population standard deviation.
    """
    raw_stats = _compute_moments(frame, column)
    rows = [("raw", raw_stats.low, raw_stats.high, raw_stats.sample_std)]
    for name, scaler in (
        ("robust", fit_robust(frame, column)),
        ("standard", _build_standard_scaler(column, raw_stats)),
    ):
        if raw_stats.low is None:
            rows.append((name, None, None, None))
        else:
            scaled_bounds = (
                (bound - scaler.center) / scaler.scale
                for bound in (raw_stats.low, raw_stats.high)
            )
            rows.append((name, *scaled_bounds, raw_stats.population_std / scaler.scale))
    return create_local_dataframe(
        frame.sparkSession,
        rows,
        "scaler STRING, min_value DOUBLE, max_value DOUBLE, std_value DOUBLE",
    )


def save_scalers(spark: SparkSession, folder: str, **scalers: Scaler) -> None:
    """Save fitted scalers by name so the same scaling can be applied to other data."""
    rows = [(name, *astuple(scaler)) for name, scaler in scalers.items()]
    JsonTable(spark, folder, "scalers", _SCALER_SCHEMA).overwrite(
        create_local_dataframe(spark, rows, _SCALER_SCHEMA).coalesce(1)
    )


def load_scalers(spark: SparkSession, folder: str) -> dict[str, Scaler]:
    """Load the scalers written by ``save_scalers``."""
    rows = JsonTable(spark, folder, "scalers", _SCALER_SCHEMA).require().collect()
    return {name: Scaler(*params) for name, *params in rows}
