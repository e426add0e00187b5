"""Hadoop file system utilities, and temporary storage in the checkpoint directory shared by all executors."""

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from itertools import cycle

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

_COMPLETE_MARKER = ".complete"
_PUBLISHED_MARKER = ".published"

_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def iter_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the names of the files at or under a path. Directories are listed lazily."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    pending = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending:
        statuses = fs.listStatusIterator(pending.pop())
        while statuses.hasNext():
            status = statuses.next()
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                yield status.getPath().getName()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme that Spark would resolve it to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the Spark part files in a directory so that their suffix matches their actual format."""
    fs, pattern = _get_filesystem_and_path(spark, f"{directory}/part-*{old_suffix}")
    for status in fs.globStatus(pattern) or []:
        part_file = status.getPath()
        if not fs.rename(
            part_file,
            _get_filesystem_and_path(
                spark, part_file.toString().removesuffix(old_suffix) + new_suffix
            )[1],
        ):
            raise OSError(f"Could not rename {part_file.toString()}.")


def publish_in_order(df: DataFrame, directory: str, name: str) -> None:
    """Atomically publish a DataFrame as a new subdirectory, so that a file stream reads it in partition order."""
    spark = df.sparkSession
    if exists(spark, f"{directory}/{name}"):
        return
    fs, staging_path = _get_filesystem_and_path(
        spark, f"{directory}/_{uuid.uuid4().hex}"
    )
    df.write.parquet(staging_path.toString())
    for part_file in sorted(
        glob_paths(spark, staging_path.toString(), "part-*"), key=len
    ):
        # The file source orders files by modification time, which has millisecond resolution.
        time.sleep(0.002)
        hadoop_path = _get_filesystem_and_path(spark, part_file)[1]
        mtime_ms = time.time_ns() // 1_000_000
        fs.setTimes(hadoop_path, mtime_ms, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != mtime_ms:
            raise OSError(
                f"The file system of {directory} cannot set modification times, and so cannot order a feed."
            )
    if not fs.rename(
        staging_path, _get_filesystem_and_path(spark, f"{directory}/{name}")[1]
    ):
        raise OSError(f"Could not publish {staging_path.toString()}.")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskframe-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/riskframe/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the checkpoint root that is deleted when its ``scratch_scope`` or the app exits."""
    path = generate_temp_path(spark, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _SCOPED_FOLDERS.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this scope on exit. DataFrames that read them must not outlive it."""
    scratch_dirs = []
    token = _SCOPED_FOLDERS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    The result survives executor loss, and later scans still benefit from column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and order within partitions."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


class RollingCache(AbstractContextManager):
    """Caches the latest version of an iteratively updated RDD.

    Versions are periodically checkpointed to shared storage, so executor loss only requires recomputing the steps
    since the last checkpoint. Caches and checkpoints created here are released as soon as they are superseded.
    """

    def __init__(self, spark: SparkSession, versions_per_checkpoint: int):
        get_checkpoint_root(spark)
        self._spark = spark
        self._is_due = cycle([True] + [False] * (versions_per_checkpoint - 1))
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []

    def hold(self, rdd: RDD) -> RDD:
        """Lazily persist the next version of the RDD. The previous version must already be materialized."""
        self._release(keep=1)
        # Records are already pickled. A serialized storage level would decompress and copy them on every pass.
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if next(self._is_due):
            rdd.checkpoint()
            self._checkpointed.append(rdd)
        return rdd

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                fs, hadoop_path = _get_filesystem_and_path(self._spark, checkpoint_path)
                fs.delete(hadoop_path, True)


def stage_and_publish(
    df: DataFrame, staging_dir: str, publish_fn: Callable[[DataFrame], None]
) -> None:
    """Stage a DataFrame under ``staging_dir`` and publish it from there. The staged copy is kept if that fails."""
    spark = df.sparkSession
    staged_path = f"{staging_dir}/{uuid.uuid4().hex}"
    df.write.parquet(staged_path)
    touch(spark, f"{staged_path}{_COMPLETE_MARKER}")
    publish_fn(spark.read.schema(df.schema).parquet(staged_path))
    for path in (f"{staged_path}{_COMPLETE_MARKER}", staged_path):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def publish_new_partitions(
    spark: SparkSession, write_fn: Callable[[str], None], table_path: str, depth: int
) -> bool:
    """Stage partitions and move them into a table, renaming at the highest directory level that the table lacks.

    Return False if one of the partitions already exists.
    """
    fs, staging_path = _get_filesystem_and_path(
        spark, f"{table_path}/_{uuid.uuid4().hex}"
    )
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_subdirs(source, target, remaining_depth: int) -> bool:
        for status in fs.listStatus(source):
            if not status.isDirectory():
                continue
            source_dir = status.getPath()
            target_dir = path_cls(target, source_dir.getName())
            if fs.exists(target_dir):
                if remaining_depth == 1 or not move_subdirs(
                    source_dir, target_dir, remaining_depth - 1
                ):
                    return False
            elif not fs.rename(source_dir, target_dir):
                raise OSError(f"Could not publish {source_dir.toString()}.")
        return True

    try:
        write_fn(staging_path.toString())
        return move_subdirs(staging_path, staging_path.getParent(), depth)
    finally:
        fs.delete(staging_path, True)


def recover_staged_output(
    spark: SparkSession, staging_dir: str, publish_fn: Callable[[DataFrame], None]
) -> None:
    """Publish any complete, unpublished output that a failed ``stage_and_publish`` left under ``staging_dir``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = {status.getPath().getName() for status in statuses}
    for name in names:
        if (
            f"{name}{_COMPLETE_MARKER}" in names
            and f"{name}{_PUBLISHED_MARKER}" not in names
        ):
            publish_fn(spark.read.parquet(f"{staging_dir}/{name}"))
            touch(spark, f"{staging_dir}/{name}{_PUBLISHED_MARKER}")
