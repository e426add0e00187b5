"""Training data preparation: deduplication, row validation, class weights, tail transforms and capped samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from riskframe.functions.hashing import row_hash_key, hashable_cells
from riskframe.functions.literals import double_literal, quoted, texts
from riskframe.functions.numeric import as_double, clipped, present
from riskframe.operators.aggregates import aggregate, union_by_name
from riskframe.operators.quantiles import compute_quantiles
from riskframe.schema import FEATURES
from riskframe.session import get_parallelism
from riskframe.sources.local import collect_single_row
from riskframe.spec import TableSpec, get_indexed_feature_names

AMOUNT_CAP = 2000.0


def filter_labelled(payments: DataFrame, label_column: str = "label") -> DataFrame:
    """Return the rows labelled legitimate (0) or fraud (1)."""
    if label_column not in payments.columns:
        raise ValueError(
            f"The payments have no label column; their columns are {payments.columns}."
        )
    is_boolean = isinstance(payments.schema[label_column].dataType, BooleanType)
    return payments.filter(
        f"{quoted(label_column)} {'IS NOT NULL' if is_boolean else 'IN (0, 1)'}"
    )


def count_classes(payments: DataFrame) -> tuple[int, int]:
    """Return the legitimate and fraudulent row counts."""
    return tuple(
        collect_single_row(
            filter_labelled(payments).selectExpr(
                "count_if(label = 0)", "count_if(label = 1)"
            )
        )
    )


def is_trainable_sql(
    features: Sequence[str] = FEATURES, spec: TableSpec = TableSpec()
) -> str:
    """Return a SQL predicate for whether a raw payment is valid for training. It never evaluates to null.

    A valid payment is labelled, has no missing features and, if the amount is a feature, has a non-negative amount.
    """
    is_non_negative = (
        f"{quoted(spec.amount_column)} >= 0"
        if spec.amount_column in features
        else "true"
    )
    return f"({as_double(spec.label_column)} IN (0, 1) AND {is_non_negative}) IS TRUE AND {is_complete_sql(features)}"


def is_complete_sql(features: Sequence[str] = FEATURES) -> str:
    """Return a SQL predicate that is true when a row has no missing features."""
    return (
        " AND ".join(f"{present(feature)} IS NOT NULL" for feature in features)
        or "true"
    )


def get_feature_columns(payments: DataFrame) -> tuple[str, ...]:
    """Return the feature columns of a table that uses the default label, time and key column names."""
    return TableSpec().features(payments)


def alias_features_by_index(
    payments: DataFrame, spec: TableSpec = TableSpec()
) -> tuple[DataFrame, tuple[str, ...]]:
    """Select the key, label and features, aliasing features by index to avoid collisions with internal columns.

    Returns the DataFrame and the feature aliases.
    """
    aliases = get_indexed_feature_names(len(spec.features(payments)))
    return spec.working_rows(payments).select("txn_id", "label", *aliases), aliases


def data_columns(payments: DataFrame) -> list[str]:
    """Return the columns used to identify duplicates: time, features and label, where present."""
    return TableSpec().data_columns(payments)


def ensure_txn_id(payments: DataFrame) -> DataFrame:
    """Add ``txn_id`` if it is missing. The ID is a content hash, so duplicate rows share the same value."""
    if "txn_id" in payments.columns:
        return payments
    return payments.selectExpr(
        f"{row_hash_key(payments.select(*map(quoted, data_columns(payments))))} AS txn_id",
        "*",
    )


def checksum_sql(payments: DataFrame, spec: TableSpec = TableSpec()) -> str:
    """Return a SQL aggregate that checksums the names and values of the key and data columns, ignoring row order."""
    columns = [
        name
        for name in (spec.key(payments), *spec.data_columns(payments))
        if name is not None
    ]
    hash_input = hashable_cells(
        payments.select(*map(quoted, columns or payments.columns))
    )
    return f"sum(CAST(xxhash64({texts(columns)}, {hash_input}) AS DECIMAL(28, 0))) AS checksum"


def deduplicate(
    payments: DataFrame,
    compared: Sequence[str] | None = None,
    key_column: str = "txn_id",
) -> DataFrame:
    """Keep the row with the lowest key in each duplicate group, and record the group size in ``n_copies``.

    NaN is normalised to null, so the two compare equal. Duplicates are partially aggregated before the shuffle, so
    groups can be arbitrarily large.
    """
    compared = data_columns(payments) if compared is None else list(compared)
    normalised_exprs = [
        (
            f"{present(column)} AS {quoted(column)}"
            if dtype in ("double", "float")
            else quoted(column)
        )
        for column, dtype in payments.dtypes
    ]
    passthrough_columns = [
        quoted(column)
        for column in payments.columns
        if column != key_column and column not in compared
    ]
    deduplicated_df = aggregate(
        payments.selectExpr(*normalised_exprs),
        list(map(quoted, compared)),
        f"min({key_column}) AS {key_column}",
        *(
            f"min_by({column}, {key_column}) AS {column}"
            for column in passthrough_columns
        ),
        "count(*) AS n_copies",
    )
    return deduplicated_df.selectExpr(*map(quoted, payments.columns), "n_copies")


def summarize_deduplication(deduplicated_df: DataFrame) -> DataFrame:
    """Summarize ``deduplicate`` output: the input row count, and the number and fraction of rows dropped."""
    return deduplicated_df.selectExpr(
        "coalesce(sum(n_copies), 0) AS n_rows",
        "coalesce(sum(n_copies - 1), 0) AS n_dropped",
    ).selectExpr("*", "n_dropped / greatest(n_rows, 1) AS dropped_share")


def aggregate_duplicate_groups(
    payments: DataFrame,
    by: Sequence[str],
    *agg_exprs: str,
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Apply SQL aggregates to each duplicate group within ``by``, for when the original column values are not needed.

    Rows are compared by a 128-bit hash, which cuts the shuffle size to a tenth. Even with a trillion rows, the
    probability of any hash collision is about 1e-15.
    """
    hash_input = hashable_cells(
        payments.select(*map(quoted, compared or data_columns(payments)))
    )
    hash_input_df = payments.selectExpr("*", f"{hash_input} AS _cells")
    hashed_df = hash_input_df.selectExpr(
        "*", "xxhash64(1, _cells) AS _high", "xxhash64(2, _cells) AS _low"
    )
    return aggregate(hashed_df, [*by, "_high", "_low"], *agg_exprs).drop(
        "_high", "_low"
    )


def count_duplicates(
    payments: DataFrame, by: Sequence[str] = (), compared: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_duplicates``: the row count minus the distinct row count."""
    duplicate_groups_df = aggregate_duplicate_groups(
        payments, by, "count(*) AS n_copies", compared=compared
    )
    return aggregate(
        duplicate_groups_df, by, "coalesce(sum(n_copies - 1), 0) AS n_duplicates"
    )


def ratio_weight(class_counts: tuple[int, int]) -> str:
    """Return SQL for a sample weight: the legitimate-to-fraud ratio for fraud rows, and 1 otherwise."""
    return f"IF(label = 1, {double_literal(compute_fraud_weight(class_counts))}, 1D)"


def compute_fraud_weight(class_counts: tuple[int, int]) -> float:
    """Return the ratio of legitimate to fraudulent rows."""
    n_legitimate, n_fraud = class_counts
    return n_legitimate / max(n_fraud, 1)


def balanced_weight(class_counts: tuple[int, int]) -> str:
    """Return SQL for a balanced sample weight, where each class's weights sum to half the row count."""
    legitimate_weight, fraud_weight = (
        double_literal(sum(class_counts) / (2 * max(count, 1)))
        for count in class_counts
    )
    return f"IF(label = 1, {fraud_weight}, {legitimate_weight})"


def build_weighted_vectors(
    payments: DataFrame, features: Sequence[str] = FEATURES, key_column: str = "txn_id"
) -> DataFrame:
    """Build the training matrix: an ordered feature array and both sample weights for every labelled payment."""
    class_counts = count_classes(payments)
    return filter_labelled(payments).selectExpr(
        key_column,
        f"array({', '.join(map(present, features))}) AS features",
        "label",
        f"{ratio_weight(class_counts)} AS ratio_weight",
        f"{balanced_weight(class_counts)} AS balanced_weight",
    )


def expand_feature_array(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace the ``features`` array with one column per feature."""
    feature_exprs = (
        f"features[{index}] AS {quoted(feature)}"
        for index, feature in enumerate(features)
    )
    return df.selectExpr("*", *feature_exprs).drop("features")


def add_tail_transforms(
    payments: DataFrame,
    column: str = "amount",
    cap: float = AMOUNT_CAP,
    clip_quantiles: tuple[float, float] = (0.01, 0.99),
) -> DataFrame:
    """Add ``capped_<column>``, ``clipped_<column>`` and ``log_<column>`` to limit the influence of a heavy tail."""
    value_expr = present(column)
    low, high = compute_quantiles(payments, column, clip_quantiles)
    return payments.selectExpr(
        "*",
        f"{clipped(value_expr, high=cap)} AS {quoted(f'capped_{column}')}",
        f"{clipped(value_expr, low, high)} AS {quoted(f'clipped_{column}')}",
        f"log1p({value_expr}) AS {quoted(f'log_{column}')}",
    )


def take_earliest_payments(
    payments: DataFrame, limits: int | Mapping[int, int], key_column: str = "txn_id"
) -> DataFrame:
    """Return the earliest labelled payments, numbered by ``position_no``.

    ``limits`` is either the overall sample size or a mapping from label to sample size. With a mapping, labels appear
    in the mapping's order.
    """
    sort_columns = ["untimed", "time_s", key_column]
    # Each task emits its own top-N rows, so coalesce scans with many splits into fewer tasks.
    labelled_df = (
        filter_labelled(payments)
        .selectExpr(
            f"{present('time_s')} IS NULL AS untimed",
            f"{present('time_s')} AS time_s",
            key_column,
            "label",
        )
        .coalesce(get_parallelism(payments.sparkSession))
    )
    strata = (
        [(labelled_df, limits)]
        if isinstance(limits, int)
        else [
            (labelled_df.filter(f"label = {label}"), limit)
            for label, limit in limits.items()
        ]
    )
    sample_df = union_by_name(
        stratum_df.orderBy(*sort_columns)
        .limit(limit)
        .selectExpr(f"{index} AS part", "*")
        for index, (stratum_df, limit) in enumerate(strata)
    )
    return (
        sample_df.selectExpr("sort_array(collect_list(struct(*))) AS picked")
        .selectExpr("posexplode(picked) AS (place, row)")
        .selectExpr(f"row.{key_column}", "row.label", "place + 1 AS position_no")
    )
