"""A keyed merge-on-read table whose write cost scales with the size of the micro-batch.

Each batch writes its changed rows, tagged with the batch ID, to a separate run folder, and readers
take the latest row per key. Compaction is tiered: every eighth batch merges the seven preceding
runs, every 64th also merges the seven larger runs before those, and so on. Readers therefore open
few folders, and each row is rewritten a logarithmic number of times. Compacted folders are reused,
so a slow reader of a running stream may hit a missing file and must then retry.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from footfall.schemas import BOOLEAN, LONG, build_schema
from footfall.sources import files
from footfall.sources.lake import create_empty_df

_BASE = 8
_COMMIT_MARKER_PREFIX = "_batch-"
_MAX_RANGES = 32


@dataclass(frozen=True)
class VersionedTable:
    """Stores the output or state of one stream, versioned by batch ID.

    Attributes:
        keys: The primary key columns. Files are sorted by them, so a filter on the first key
            skips most of the data if that column is numeric or a string.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = files.glob_names(self.spark, self.path, f"*/{_COMMIT_MARKER_PREFIX}*")
        return max(
            (int(name.rpartition(_COMMIT_MARKER_PREFIX)[2]) + 1 for name in markers),
            default=0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the snapshot prior to batch ``before``, as a retry requires."""
        runs = _list_run_folders(self.batches() if before is None else before)
        versions = self._versions(runs)
        latest = self._latest(versions) if len(runs) > 1 else versions
        return latest.filter("not deleted").select(*self.schema.names)

    def write(
        self, batch_id: int, upserts: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Commit a batch unless already committed. An upsert overrides a delete of the same key."""
        num_committed = self.batches()
        if batch_id == num_committed - 1:
            return
        if batch_id != num_committed:
            raise RuntimeError(
                f"{self.path} is at {num_committed} and cannot take batch {batch_id}"
            )
        versions = self._stamped(upserts, batch_id, False)
        if deleted is not None:
            versions = versions.union(self._stamped(deleted, batch_id, True))
        runs = _list_run_folders(num_committed + 1)
        runs_to_compact = set(_list_run_folders(num_committed)) - set(runs)
        if runs_to_compact or deleted is not None:
            versions = self._latest(versions.union(self._versions(runs_to_compact)))
        if len(runs) == 1:
            versions = versions.filter("not deleted")
        folder = f"{self.path}/{runs[0]}"
        versions.sortWithinPartitions(*self.keys).write.parquet(folder, "overwrite")
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER_PREFIX}{batch_id}")

    def _stamped(self, df: DataFrame, batch_id: int, deleted: bool) -> DataFrame:
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        metadata_columns = lit(batch_id).cast(LONG).alias("batch"), lit(deleted).alias(
            "deleted"
        )
        return df.select(*columns, *metadata_columns)

    def _versions(self, runs: Collection[str]) -> DataFrame:
        schema = build_schema(self.schema, batch=LONG, deleted=BOOLEAN)
        if not runs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{run}" for run in runs]
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("batch"), "deleted")
        version_rank = row_number().over(newest_first)
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def overlaps_periods(
    first: str, last: str, periods: Collection[int], seconds: int
) -> Column:
    """Build a predicate for rows whose ``first`` to ``last`` time range overlaps any given period.

    Nearby periods are merged into a few ranges for Parquet data skipping, so extra rows may match.
    """
    periods = sorted(periods)
    gaps = {i: periods[i] - periods[i - 1] for i in range(1, len(periods))}
    largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_RANGES - 1]
    boundaries = sorted(
        {0, *[i for i in largest_gap_indices if gaps[i] > 1], len(periods)}
    )
    range_predicates = [
        (col(last) >= periods[start] * seconds)
        & (col(first) < (periods[stop - 1] + 1) * seconds)
        for start, stop in pairwise(boundaries)
    ]
    return reduce(lambda acc, predicate: acc | predicate, range_predicates, lit(False))


def _list_run_folders(num_batches: int) -> list[str]:
    """Return the active run folders after ``num_batches`` commits, newest first."""
    names, level = [], 0
    while num_batches:
        num_batches, num_runs = divmod(num_batches, _BASE)
        names += [f"run-{level}-{run_number}" for run_number in range(num_runs, 0, -1)]
        level += 1
    return names
