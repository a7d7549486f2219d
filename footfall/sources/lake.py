"""Parquet tables with partition-level updates, and the silver and gold table definitions."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    expr,
    lit,
    nvl,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.times import is_in_dates
from footfall.operators.skew import skew_join
from footfall.sources import files
from footfall.workspace import Scratch, observe

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_APPEND_ONLY_MARKER = "_append_only"
_CONCURRENT_WRITES = 8
_SMALL_FILE_BYTES = 4 * 2**20


class _WriteMode(NamedTuple):
    save: str
    scope: str


_STATIC_OVERWRITE = _WriteMode("overwrite", "static")
_DYNAMIC_OVERWRITE = _WriteMode("overwrite", "dynamic")
_APPEND = _WriteMode("append", "static")


def day_partition_names(days: Iterable[date]) -> list[str]:
    """Return the partition names for ``days`` in a table partitioned first by ``dt``."""
    return [f"dt={day}" for day in days]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a fixed schema and a single writer.

    Every write is rebalanced on the partition columns, so a small partition becomes one file and
    a large one is split across many tasks. A partition is named by its relative path, such as
    ``dt=2025-02-03/hour=08``.

    Attributes:
        sort_by: Sort order within each file, for compression and statistics-based data skipping.
        generated: SQL expressions for partition columns derived from the schema's columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    generated: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self._current_path())

    def require(self) -> "ParquetTable":
        """Return this table, or raise if it does not exist. Use this to validate job inputs."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the given partitions.

        A missing table or partition is treated as empty.
        """
        return self._scan(partitions).select(*self.schema.names)

    def read_with_origin(self, partitions: Collection[str]) -> DataFrame:
        """Read existing partitions, adding ``partition`` and ``file_name`` as in ``data_files``."""
        source_file_columns = self._origin(col("_metadata.file_path"))
        return self._scan(partitions).select(*self.schema.names, *source_file_columns)

    def data_files(self) -> DataFrame:
        """List each file's ``partition``, ``file_name`` and ``length`` without opening it."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(*self._origin(col("path")), "length")

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days``. The first partition column must be ``dt``."""
        return self.read(day_partition_names(days))

    def partition_of_row(self) -> Column:
        """Return an expression for each row's partition name."""
        return self._name_of(
            [self.generated.get(name, name) for name in self.partition_by]
        )

    def partitions_holding(self, df: DataFrame, keys: Sequence[str]) -> set[str]:
        """Return the partitions that match ``df`` on ``keys``; may include false positives.

        Only the key columns of the table are read, and only their hashes are shuffled.
        """
        key_hash = xxhash64(*keys).alias("digest")
        existing_df = self._with_generated(self.read()).select(
            key_hash, *self.partition_by
        )
        matched_df = existing_df.join(df.select(key_hash), "digest", "left_semi")
        return set(
            matched_df.agg(collect_set(self._name_of(self.partition_by))).first()[0]
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        if self.partition_by or not self.exists():
            return self._overwrite(df)
        return self._rewrite_whole(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. Run ``compact`` after many small appends."""
        self._write(df, _APPEND, None, {})

    def forbid_rewrites(self) -> None:
        """Mark the table append-only, as streaming readers would see rewritten rows twice."""
        files.touch(self.spark, f"{self.path}/{_APPEND_ONLY_MARKER}")

    def write_partitions(
        self, df: DataFrame, predicate: Column | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Write ``df`` with dynamic partition overwrite, leaving other partitions unchanged.

        The aggregate ``metrics`` are collected in the write tasks, where a retried task counts only
        once. They cover all of ``df``, but only rows matching ``predicate`` are written.
        """
        return self._write(df, _DYNAMIC_OVERWRITE, predicate, metrics)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the partitions in ``df`` and truncate any ``partitions`` that get no rows."""
        if not self.partition_by:
            self._rewrite_whole(df)
            return
        written = self.write_partitions(df, names=collect_set(self.partition_of_row()))[
            "names"
        ]
        stale_paths = files.list_existing_paths(
            self.spark, self.path, set(partitions) - set(written)
        )
        empty_df = self.read([]).drop(*self.partition_by)
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            list(
                pool.map(
                    lambda path: empty_df.write.parquet(path, "overwrite"), stale_paths
                )
            )

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Replace the rows whose ``dt`` is in ``days`` with ``df``; other days are unchanged."""
        if tuple(self.partition_by) == ("dt",):
            self.replace_partitions(df, day_partition_names(days))
            return
        df = df.select(*self.schema.names)
        is_replaced = is_in_dates("dt", days)
        partitions = self._partitions_of(self.read().filter(is_replaced).union(df))
        retained_df = self.read(partitions).filter(~is_replaced.eqNullSafe(True))
        self.replace_partitions(retained_df.union(df), partitions)

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, rewriting only the affected partitions."""
        if partitions := self._partitions_of(
            skew_join(self.read(), keys_df, keys_df.columns, "left_semi")
        ):
            retained_df = skew_join(
                self.read(partitions), keys_df, keys_df.columns, "left_anti"
            )
            self.replace_partitions(retained_df, partitions)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], keys_move: bool = True
    ) -> None:
        """Upsert ``df``, replacing all existing rows that have the same non-null ``keys``.

        Only partitions that gain or lose rows are rewritten. Pass ``keys_move=False`` if keys
        never change partition, to avoid scanning the rest of the table for them.
        """
        keys = list(keys)
        if keys == list(self.partition_by):
            self.write_partitions(df)
            return
        with Scratch(self.spark) as scratch:
            partition_names = collect_set(self.partition_of_row())
            df, metrics = scratch.keep_measured(
                df.select(*self.schema.names), names=partition_names
            )
            affected_partitions = set(metrics["names"])
            if keys_move and self.partition_by:
                affected_partitions |= self.partitions_holding(df, keys)
            if affected_partitions:
                retained_df = self.read(affected_partitions).join(
                    df.select(*keys), keys, "left_anti"
                )
                self.replace_partitions(
                    retained_df.unionByName(df), affected_partitions
                )

    def compact(self, small_files: int = 4) -> list[str]:
        """Compact partitions of mostly small files (at least ``small_files``); return their names."""
        file_counts = self.data_files().groupBy("partition")
        file_counts = file_counts.agg(
            count("*").alias("files"),
            count_if(col("length") < _SMALL_FILE_BYTES).alias("small"),
        )
        fragmented_df = file_counts.filter(
            (col("small") >= small_files) & (col("small") * 2 > col("files"))
        )
        partitions = sorted(row.partition for row in fragmented_df.collect())
        if partitions:
            self.replace_partitions(self.read(partitions), partitions)
        return partitions

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        base_path = self._current_path()
        paths = files.list_existing_paths(
            self.spark, base_path, [""] if partitions is None else partitions
        )
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        if not self.partition_by:
            return [""]
        return df.agg(collect_set(self.partition_of_row())).first()[0]

    def _origin(self, path: Column) -> list[Column]:
        segments = split(path, "/")
        depth = len(self.partition_by)
        partition = array_join(F.slice(segments, -depth - 1, depth), "/")
        return [
            partition.alias("partition"),
            element_at(segments, -1).alias("file_name"),
        ]

    def _current_path(self) -> str:
        """Return the table path, or the recovery backup path after an interrupted rewrite."""
        interrupted = not self.partition_by and self._next_version().is_complete()
        return self._next_version().path if interrupted else self.path

    def _next_version(self) -> files.RecoveryBackup:
        return files.RecoveryBackup(self.spark, f"{self.path.rstrip('/')}.next")

    def _rewrite_whole(self, df: DataFrame) -> int:
        """Overwrite an unpartitioned table with a DataFrame that may be derived from it.

        Spark clears the target directory before writing, so the rows go to a recovery backup first.
        Reads use that backup until the overwrite succeeds, even across repeated failures.
        """
        backup = self._next_version()
        with Scratch(self.spark) as scratch:
            if backup.is_complete():
                df = scratch.keep(df)
                self._overwrite(backup.read(self.schema))
            backup.write(df.select(*self.schema.names))
        row_count = self._overwrite(backup.read(self.schema))
        backup.discard()
        return row_count

    def _overwrite(self, df: DataFrame) -> int:
        return self._write(df, _STATIC_OVERWRITE, None, {"written": count("*")})[
            "written"
        ]

    def _write(
        self,
        df: DataFrame,
        mode: _WriteMode,
        predicate: Column | None,
        metrics: Mapping[str, Column],
    ) -> dict[str, Any]:
        # File sink readers use its metadata log, so would miss new files and fail on deleted ones.
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise RuntimeError(
                f"{self.path} is written by a stream and takes no other writer"
            )
        if mode != _APPEND and files.exists(
            self.spark, f"{self.path}/{_APPEND_ONLY_MARKER}"
        ):
            raise RuntimeError(
                f"{self.path} is written by a stream and cannot be rewritten"
            )
        df = files.rebalance_by(self._with_generated(df), self.partition_by)
        observation = None
        if metrics:
            df, observation = observe(df, **metrics)
        if predicate is not None:
            df = df.filter(predicate)
        df = df.select(*self.schema.names, *self.generated)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.options(
            partitionOverwriteMode=mode.scope, **files.isolated_staging_options()
        )
        with files.parallel_partitioned_write(df.sparkSession):
            writer.partitionBy(*self.partition_by).parquet(self.path, mode.save)
        return observation.get if observation else {}

    def _with_generated(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: expr(sql) for name, sql in self.generated.items()})

    def _name_of(self, value_exprs: Sequence[str]) -> Column:
        segments = [
            concat(lit(f"{name}="), nvl(expr(sql).cast("string"), lit(_NULL_PARTITION)))
            for name, sql in zip(self.partition_by, value_exprs)
        ]
        return concat_ws("/", *segments)


def silver_table(spark: SparkSession, path: str, hourly: bool = True) -> ParquetTable:
    """Return the cleaned events table, partitioned by event date and, if ``hourly``, by hour."""
    partition_by = ("dt", "hour") if hourly else ("dt",)
    return ParquetTable(
        spark, path, schemas.SILVER_EVENT_SCHEMA, partition_by, ("user_id", "event_ts")
    )


class GoldTables(NamedTuple):
    """A session table and the daily metrics table aggregated from it."""

    sessions: ParquetTable
    daily_metrics: ParquetTable


def gold_tables(spark: SparkSession, path: str) -> GoldTables:
    """Return the gold tables for full runs, where session keys are numbered per user."""
    return GoldTables(
        ParquetTable(spark, f"{path}/sessions", schemas.KEYED_SESSION_SCHEMA, ("dt",)),
        ParquetTable(
            spark,
            f"{path}/daily_metrics",
            schemas.DAILY_METRICS_SCHEMA,
            sort_by=("dt",),
        ),
    )


def incremental_gold_tables(spark: SparkSession, path: str) -> GoldTables:
    """Return the gold tables for incremental and streaming jobs.

    One late event can renumber all of a user's later sessions, so sessions are keyed by user and
    start time instead. They also store their funnel stages, so daily metrics can be recomputed
    without rereading the events.
    """
    return GoldTables(
        ParquetTable(
            spark, f"{path}/session_facts", schemas.SESSION_FACTS_SCHEMA, ("dt",)
        ),
        ParquetTable(
            spark, f"{path}/daily_facts", schemas.DAILY_METRICS_SCHEMA, ("dt",)
        ),
    )
