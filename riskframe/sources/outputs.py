"""Parquet and JSON output tables, with writes that are safe to retry after a failure.

Each table is a subdirectory of the output directory, named by the job, so overwriting a table does not affect
anything else in that directory. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.literals import quoted
from riskframe.session import bulk_listing
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import (
    exists,
    stage_and_publish,
    recover_staged_output,
    publish_new_partitions,
)


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema.

    Rows are rebalanced before a partitioned write to limit the number of files per partition. Set ``regroup=False``
    to skip that shuffle when there are few partitions or the data is already clustered by partition.

    Spark overwrites partitions sequentially on the driver. Set ``expects_new`` if a target partition can only exist
    when a write is retried, so that entire parent directories can usually be moved into place with a single rename.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType | str
    partition_by: Sequence[str] = ()
    regroup: bool = True
    expects_new: bool = False

    file_format: ClassVar[str] = "parquet"
    options: ClassVar[dict[str, str]] = {}

    @classmethod
    def write(cls, df: DataFrame, output_dir: str, name: str) -> DataFrame:
        """Create or overwrite the named table, and return a DataFrame that reads from it."""
        return cls.like(df, output_dir, name).overwrite(df)

    @classmethod
    def like(
        cls, df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Return a table definition with the given name and the schema of ``df``."""
        return cls(df.sparkSession, output_dir, name, df.schema, partition_by)

    @property
    def path(self) -> str:
        """The directory containing the table's files."""
        return f"{self.folder}/{self.name}"

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).names

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return exists(self.spark, self.path)

    def require(self) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no {self.name} in {self.folder}.")
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(self.schema)
        )
        with bulk_listing(self.spark) if self.partition_by else nullcontext():
            return reader.load(self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        return (
            self.require()
            if self.exists()
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table, and return a DataFrame that reads from it."""
        self._writer(df).option("partitionOverwriteMode", "static").save(
            self.path, mode="overwrite"
        )
        return (
            self.require().select(*map(quoted, df.columns))
            if self.partition_by
            else self.require()
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        if self.expects_new:
            write_fn = self._writer(df).option("partitionOverwriteMode", "static").save
            if publish_new_partitions(
                self.spark, write_fn, self.path, len(self.partition_by)
            ):
                return
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            self.path, mode="overwrite"
        )

    def append(
        self, df: DataFrame, unique_by: Sequence[str], prune_by: Sequence[str] = ()
    ) -> None:
        """Append rows whose key is not already in the table. Existing rows are never modified.

        The key lookup is pruned to the values that ``df`` has in the partition and ``prune_by`` columns, which should
        have low cardinality.
        """
        if self.exists():
            existing_df = self._stored_beside(df, [*self.partition_by, *prune_by])
            df = df.join(existing_df, list(unique_by), "left_anti").select(
                *map(quoted, df.columns)
            )
        self._writer(df).save(self.path, mode="append")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        A key must always map to the same partition. Partition columns must be non-null and low-cardinality, e.g. dates.
        """
        self.recover()
        if self.exists():
            existing_df = self._stored_beside(df, self.partition_by)
            df = df.unionByName(existing_df.join(df, list(keys), "left_anti"))
        self.rewrite(df)

    def rewrite(self, df: DataFrame) -> None:
        """Like ``overwrite_partitions``, but safe for a DataFrame derived from this table.

        The data is fully staged first, so a failure while replacing the old files cannot cause data loss.
        """
        if self.exists():
            stage_and_publish(df, self._staging_path, self.overwrite_partitions)
        else:
            self.overwrite_partitions(df)

    def recover(self) -> None:
        """Complete an interrupted ``rewrite``. Call this before reading the input for the next rewrite."""
        recover_staged_output(self.spark, self._staging_path, self.overwrite_partitions)

    def _stored_beside(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        existing_df = self.require()
        for column in columns:
            existing_df = existing_df.filter(
                F.col(column).isin(
                    [value for (value,) in df.select(column).distinct().collect()]
                )
            )
        return existing_df

    @property
    def _staging_path(self) -> str:
        return f"{self.folder}/staging/{self.name}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by and self.regroup:
            # Adaptive query execution splits skewed partitions that are too large for one task.
            df = df.hint("rebalance", *self.partition_by)
        return (
            df.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )


class JsonTable(Table):
    """A JSON Lines table for reports and logs. Writes explicit nulls and timestamps with microsecond precision."""

    file_format = "json"
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


class CsvTable(Table):
    """A CSV table with a header row, for tools that cannot read Parquet."""

    file_format = "csv"
    options = {"header": "true"}
