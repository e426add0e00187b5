"""Column role mapping that allows training on any numeric table with a binary label."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskframe.functions.hashing import row_hash_key
from riskframe.functions.literals import quoted
from riskframe.functions.numeric import as_double
from riskframe.schema import FEATURES, ID_COLUMNS


def make_unique_column_name(name: str, columns: Iterable[str]) -> str:
    """Append underscores to a lowercase name until it no longer collides with any column, ignoring case."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def get_indexed_feature_names(n_features: int) -> tuple[str, ...]:
    """Return the feature column names used by ``TableSpec.working_rows``."""
    return tuple(f"feature_{index}" for index in range(n_features))


@dataclass(frozen=True)
class TableSpec:
    """The names of a table's label, amount, time and key columns. The defaults match the standard payments schema.

    Only the label column is required. The amount is the feature that gets scaled. The time column is used for
    deduplication and then dropped. Tables without a unique key get a surrogate key hashed from the row contents.
    Unless ``feature_columns`` is set, the features are all other numeric columns except this library's ID columns.
    """

    label_column: str = "label"
    amount_column: str = "amount"
    time_column: str = "time_s"
    key_column: str = "txn_id"
    feature_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        columns = [self.label_column, *self.feature_columns]
        if len({column.lower() for column in columns}) < len(columns):
            raise ValueError(
                f"The label and the features must all be different columns: {self}"
            )

    @property
    def own_names(self) -> tuple[str, ...]:
        """The explicitly configured column names, i.e. non-default role columns and ``feature_columns``."""
        roles = ("label_column", "amount_column", "time_column", "key_column")
        overrides = (
            getattr(self, role)
            for role in roles
            if getattr(self, role) != getattr(TableSpec, role)
        )
        return tuple(dict.fromkeys((*overrides, *self.feature_columns)))

    def _optional(self, role: str, df: DataFrame) -> str | None:
        """Return a role's column name, or None if it is missing or is a default name assigned to another role."""
        name = getattr(self, role)
        is_reassigned = name == getattr(TableSpec, role) and name in self.own_names
        return name if name in df.columns and not is_reassigned else None

    def key(self, df: DataFrame) -> str | None:
        """Return the name of the key column, or None if there is none."""
        return self._optional("key_column", df)

    def time(self, df: DataFrame) -> str | None:
        """Return the name of the time column, or None if there is none."""
        return self._optional("time_column", df)

    def features(self, df: DataFrame) -> tuple[str, ...]:
        """Return the feature columns in schema order. The standard features come first if all of them are present."""
        excluded_cols = {self.label_column, self.time(df), self.key(df), *ID_COLUMNS}
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        standard_cols = FEATURES if set(FEATURES) <= set(df.columns) else ()
        return self.feature_columns or tuple(
            name
            for name in dict.fromkeys((*standard_cols, *numeric_cols))
            if name not in excluded_cols
        )

    def data_columns(self, df: DataFrame) -> list[str]:
        """Return the columns used for deduplication: time, features and label, where present."""
        candidate_cols = dict.fromkeys(
            (self.time(df), *self.features(df), self.label_column)
        )
        return [column for column in candidate_cols if column in df.columns]

    @property
    def _is_usual(self) -> bool:
        return (
            replace(
                self, time_column=TableSpec.time_column, key_column=TableSpec.key_column
            )
            == TableSpec()
        )

    def required_features(self, df: DataFrame) -> tuple[str, ...]:
        """Return the features required by validation: the standard ones for a standard spec, otherwise all of them."""
        return FEATURES if self._is_usual else self.features(df)

    def absent_columns(self, df: DataFrame) -> list[str]:
        """Return the required or explicitly configured columns that are missing from ``df``."""
        return sorted(
            {*self.required_features(df), self.label_column, *self.own_names}
            - set(df.columns)
        )

    def working_rows(self, df: DataFrame) -> DataFrame:
        """Project to ``txn_id``, ``time_s``, indexed features and ``label``, so that source names cannot collide.

        Feature names come from ``get_indexed_feature_names``. Labels other than 0 or 1 become null. Without a key
        column, identical rows get the same ``txn_id`` regardless of partitioning.
        """
        if self.label_column not in df.columns:
            raise ValueError(
                f"The payments have no label column; their columns are {df.columns}."
            )
        if missing_cols := [name for name in self.own_names if name not in df.columns]:
            raise ValueError(
                f"The payments lack {', '.join(missing_cols)}; their columns are {df.columns}."
            )
        key_col = self.key(df)
        time_col = self.time(df)
        feature_cols = self.features(df)
        label_col = self.label_column
        return df.selectExpr(
            f"{quoted(key_col) if key_col else row_hash_key(df.select(*map(quoted, self.data_columns(df))))} AS txn_id",
            f"{quoted(time_col) if time_col else 'DOUBLE(NULL)'} AS time_s",
            *(
                f"{quoted(feature)} AS {alias}"
                for feature, alias in zip(
                    feature_cols, get_indexed_feature_names(len(feature_cols))
                )
            ),
            f"IF({as_double(label_col)} IN (0, 1), INT({as_double(label_col)}), NULL) AS label",
        )
