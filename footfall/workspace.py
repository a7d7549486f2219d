"""Materialization of intermediate results on shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, the
files survive executor loss, and reading them back gives the optimizer accurate size statistics, so
it broadcasts an intermediate result only when that result is small.
"""

import functools
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.session import is_local
from footfall.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"footfall-{uuid.uuid4().hex}"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="footfall-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_folder().name
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return the root folder for this process's temporary data."""
    return f"{get_shared_folder(spark)}/{_RUN_NAME}"


def release(spark: SparkSession) -> None:
    """Delete this process's temporary folder; DataFrames that read from it become unusable."""
    fs, hadoop_path = resolve_hadoop_path(spark, get_run_folder(spark))
    fs.delete(hadoop_path, True)


class Scratch:
    """A unique temporary folder, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{get_run_folder(spark)}/{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the folder."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back to truncate its lineage."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` like ``keep`` and compute aggregate ``metrics`` in the same pass."""
        observed_df, observation = observe(df, **metrics)
        return self.keep(observed_df), observation.get

    def discard(self) -> None:
        """Delete the folder and its contents."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._root)
        fs.delete(hadoop_path, True)


class Snapshots:
    """Checkpoints the state of an iterative algorithm, retaining only the latest snapshot."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current = Scratch(spark)

    def advance(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next snapshot and return it with its aggregate ``metrics``."""
        next_scratch = Scratch(self._spark)
        result = (
            next_scratch.keep_measured(df, **metrics)
            if metrics
            else (next_scratch.keep(df), {})
        )
        self._current.discard()
        self._current = next_scratch
        return result


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store the result until ``release`` is called."""
    return Scratch(df.sparkSession).keep(df)


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to ``df``; the next action on it populates the observation."""
    observation = Observation()
    named_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *named_metrics), observation
