"""Streaming job that computes drift (PSI) per feature and time window from captured payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.calendar import to_utc_date
from riskframe.operators.drift import BaselineProfile, compute_feature_psi
from riskframe.sources.outputs import Table
from riskframe.streaming.runner import StreamSettings, start_foreach_batch


def get_window_psi_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the ``window_psi`` table, which has one row per window and feature."""
    schema = "window_start TIMESTAMP, feature STRING, n_values BIGINT, psi DOUBLE, severity STRING, date DATE"
    return Table(spark, output_dir, "window_psi", schema, ["date"])


def start_window_psi(
    captured_df: DataFrame,
    profile: BaselineProfile,
    output_dir: str,
    window_duration: str = "6 hours",
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain ``window_psi``. State is one count per window, feature and bin, regardless of payment volume."""
    windowed_df = settings.watermarked(captured_df, "captured_at").withColumn(
        "window", F.window("captured_at", window_duration)
    )
    psi_df = compute_feature_psi(
        profile.restricted_to(captured_df.columns), windowed_df, ["window"]
    ).selectExpr(
        "window.start AS window_start",
        "feature",
        "n_recent AS n_values",
        "psi",
        "severity",
        f"{to_utc_date('window.start')} AS date",
    )
    table = get_window_psi_table(captured_df.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, ["window_start", "feature"])

    return start_foreach_batch(
        psi_df, f"{table.path}.checkpoint", upsert_batch, settings
    )
