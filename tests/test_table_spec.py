"""Tests for tables with custom column names and no key column, from validation to the model registry."""

import json

import pytest
from riskframe.models.scoring import score
from riskframe.models.selection import prepare_training_payments
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import materialize
from riskframe.spec import TableSpec
from tests.helpers import NAN, make_random_payments

SPEC = TableSpec(
    label_column="is.fraud", amount_column="charge (€)", time_column="elapsed"
)
FEATURES = ("Split", "n_copies", "label", "charge (€)", "amount")


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="module")
def table(spark):
    """Return 400 distinct rows with no key column. One appears three times, with a null or NaN time."""
    rows = [
        (
            row["time_s"],
            row["v4"],
            row["v14"],
            row["v1"],
            row["amount"],
            row["v2"],
            "note",
            bool(row["label"]),
        )
        for row in make_random_payments(400, fraud_every=10)
    ]
    rows[:1] = [(missing_time, *rows[0][1:]) for missing_time in (None, NAN, None)]
    schema = f"elapsed DOUBLE, {', '.join(f'`{name}` DOUBLE' for name in FEATURES)}, note STRING, `is.fraud` BOOLEAN"
    return materialize(create_local_dataframe(spark, rows, schema).coalesce(1))


def test_spec_resolves_column_roles_and_features(spark, table):
    assert SPEC.features(table) == FEATURES and SPEC.absent_columns(table) == []
    assert TableSpec(
        "is.fraud", key_column="id", feature_columns=("label", "x")
    ).absent_columns(table) == ["id", "x"]
    default_names_df = create_local_dataframe(
        spark,
        [],
        "speed INT, amount DOUBLE, txn_id BIGINT, v2 DOUBLE, time_s DOUBLE, label INT",
    )
    assert (
        TableSpec().features(default_names_df) == ("speed", "amount", "v2")
        and len(TableSpec().absent_columns(default_names_df)) == 27
    )
    assert TableSpec(amount_column="time_s").features(default_names_df) == (
        "speed",
        "amount",
        "v2",
        "time_s",
    )
    assert TableSpec("Class", feature_columns=("V1", "Amount")).own_names == (
        "Class",
        "V1",
        "Amount",
    )
    with pytest.raises(ValueError, match="different columns"):
        TableSpec("y", feature_columns=("x", "Y"))
    with pytest.raises(ValueError, match="lack id"):
        TableSpec(key_column="id").working_rows(default_names_df)
