"""Index for finding the partitions that contain given keys without a full table scan or shuffle.

The index is stored under the table directory and maps each key's hash to its partition. It is
bucketed by that hash, so a lookup shuffles only the requested keys. New data files are indexed
before each lookup, so writers do not need to maintain the index. Stale entries for rewritten files
remain until the next rebuild, which can only cause false positives.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, xxhash64

from footfall.schemas import LONG, STRING, build_schema
from footfall.sources import files
from footfall.sources.lake import ParquetTable
from footfall.workspace import Scratch

_INDEXED_FILE_SCHEMA = build_schema(partition=STRING, file_name=STRING, addition=LONG)
_FILE_KEY = ["partition", "file_name"]
_ADDITIONS_BEFORE_REBUILD = 64


class KeyIndex:
    """Key-to-partition index on the ``keys`` columns of a partitioned ``table``."""

    def __init__(self, table: ParquetTable, keys: Sequence[str]):
        self._table, self._spark = table, table.spark
        self._digest = xxhash64(*keys).alias("digest")
        self._folder = f"{table.path}/_index/{'-'.join(keys)}"
        self._indexed = ParquetTable(
            table.spark, f"{self._folder}/files", _INDEXED_FILE_SCHEMA
        )

    def partitions_holding(self, df: DataFrame) -> set[str]:
        """Return the partitions containing any key in ``df``; may include false positives."""
        if not self._table.exists():
            return set()
        with self.matches(df) as partitions_df:
            return {row.partition for row in partitions_df.collect()}

    @contextmanager
    def matches(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the lookup query for ``partitions_holding``, valid only inside the context."""
        with self._entries() as (name, num_buckets):
            self._catch_up(name, num_buckets)
            matched_df = self._spark.table(name).join(
                df.select(self._digest), "digest", "left_semi"
            )
            yield matched_df.select("partition").distinct()

    @contextmanager
    def _entries(self) -> Iterator[tuple[str, int]]:
        """Temporarily register the index table, as Spark reads bucketing only from the catalog."""
        existing_dirs = files.glob_names(self._spark, self._folder, "buckets-*")
        default_buckets = self._spark.conf.get("spark.sql.shuffle.partitions")
        bucket_dir = min(existing_dirs, default=f"buckets-{default_buckets}")
        name = f"footfall_index_{uuid.uuid4().hex}"
        num_buckets = int(bucket_dir.partition("-")[2])
        fs, location = files.resolve_hadoop_path(
            self._spark, f"{self._folder}/{bucket_dir}"
        )
        fs.mkdirs(location)
        self._spark.sql(
            f"CREATE TABLE {name} (digest BIGINT, partition STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=fs.makeQualified(location).toString(),
        )
        try:
            yield name, num_buckets
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _catch_up(self, name: str, num_buckets: int) -> None:
        """Index new data files. Each update adds a file per bucket, so rebuild periodically."""
        update_number = (
            self._indexed.read().agg(F.max("addition")).first()[0] or 0
        ) + 1
        if update_number > _ADDITIONS_BEFORE_REBUILD:
            self._indexed.replace(self._indexed.read([]))
            update_number = 1
        with Scratch(self._spark) as scratch:
            new_files_df = self._table.data_files().join(
                self._indexed.read(), _FILE_KEY, "left_anti"
            )
            new_files_df, metrics = scratch.keep_measured(
                new_files_df, names=collect_set("partition")
            )
            if not metrics["names"]:
                return
            source_df = self._table.read_with_origin(metrics["names"])
            source_df = source_df.join(new_files_df, _FILE_KEY, "left_semi")
            entries_df = source_df.select(self._digest, "partition").repartition(
                num_buckets, "digest"
            )
            entries_df.write.insertInto(name, overwrite=update_number == 1)
            self._indexed.append(
                new_files_df.withColumn("addition", lit(update_number).cast(LONG))
            )
