"""File operations for Hadoop-compatible storage, and shared write helpers."""

import secrets
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.session import overridden

_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MIN_PARTITIONS = 128


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_existing_paths(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist under ``base_dir``."""
    fs = resolve_hadoop_path(spark, base_dir)[0]
    path_class = _get_hadoop_path_class(spark)
    paths = [f"{base_dir}/{name}" for name in sorted(names)]
    return [path for path in paths if fs.exists(path_class(path))]


def glob_names(spark: SparkSession, base_dir: str, pattern: str) -> set[str]:
    """Return the paths relative to ``base_dir`` that match a glob such as ``dt=*/hour=08``."""
    fs, glob_path = resolve_hadoop_path(spark, f"{base_dir}/{pattern}")
    paths = [status.getPath().toString() for status in fs.globStatus(glob_path) or []]
    depth = len(pattern.split("/"))
    return {"/".join(path.split("/")[-depth:]) for path in paths}


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories, unless the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating any missing parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory; raise ``OSError`` if the target exists or the rename fails."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_hadoop_path_class(spark)(new_path)
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


class RecoveryBackup:
    """A durable backup of rows for failure recovery, kept until the job writes them to the target."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._marker = f"{path}/_COMPLETE"
        self._written = False

    def is_complete(self) -> bool:
        """Return whether a complete backup exists from this run or an earlier one."""
        return (
            exists(self._spark, self._marker)
            and read_bytes(self._spark, self._marker) == b"yes"
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the backup, marking it incomplete until the write finishes."""
        write_bytes(self._spark, self._marker, b"no")
        df.write.parquet(self.path, "overwrite")
        write_bytes(self._spark, self._marker, b"yes")
        self._written = True

    def read(self, schema: StructType) -> DataFrame:
        """Read the backed-up rows."""
        return self._spark.read.schema(schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the backup only if this instance wrote it."""
        for path in (self._marker, self.path) if self._written else ():
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)


def isolated_staging_options() -> dict[str, int]:
    """Return writer options that make an append commit only its own files.

    By default all jobs share one staging directory, so the next job would also commit any files
    left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def rebalance_by(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, splitting skewed partitions and coalescing small ones."""
    if not partition_columns:
        return df.hint("rebalance")
    # With only as many shuffle partitions as tasks, large table partitions would often collide.
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_PARTITIONS
    )
    return df.hint("rebalance", num_partitions, *partition_columns)


def parallel_partitioned_write(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps even small partitioned writes parallel.

    Each output partition needs a new file regardless of its row count. AQE coalesces by byte size
    alone and would assign a thousand near-empty hourly partitions to a single task.
    """
    return overridden(spark, _MIN_PARTITION_SIZE_SETTING, "8k")


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
