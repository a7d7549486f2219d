"""Row-level upserts and deletes on the silver table, leaving unaffected partitions untouched."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from footfall.operators.cleaning import DEDUP_ORDER, clean
from footfall.operators.skew import filter_by_keys, skew_join
from footfall.schemas import SILVER_EVENT_SCHEMA
from footfall.sources.key_index import KeyIndex
from footfall.sources.lake import ParquetTable
from footfall.workspace import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventChanges:
    """A change set for the silver table that has been computed but not yet committed.

    Attributes:
        rows: Events with an ``outcome``: ``inserted`` or ``updated`` for new versions, and
            ``removed`` for stored versions to delete.
        partitions: The partitions that must be rewritten because they have updates or deletes.
        outdated: A single-column DataFrame of the keys to delete from silver.
    """

    silver: ParquetTable
    rows: DataFrame
    partitions: list[str]
    outdated: DataFrame

    @classmethod
    def of(
        cls,
        silver: ParquetTable,
        changes: DataFrame,
        scratch: Scratch,
        key: str = "event_id",
    ) -> "EventChanges":
        """Build a change set, materializing ``changes`` so rewriting silver cannot affect them.

        Every stored event that shares its ``key`` with a removed row is deleted. The keys are
        materialized separately, so their size alone determines whether the join shuffles silver.
        """
        rewrite_partition = when(
            col("outcome") != "inserted", silver.partition_of_row()
        )
        changes, metrics = scratch.keep_measured(
            changes, names=collect_set(rewrite_partition)
        )
        outdated = scratch.keep(
            changes.filter(col("outcome") == "removed").select(key).distinct()
        )
        return cls(silver, changes, list(metrics["names"]), outdated)

    @property
    def winners(self) -> DataFrame:
        """The inserted and updated rows."""
        return self.rows.filter(col("outcome") != "removed")

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the events for ``days`` with the changes applied. May include other days."""
        return self._applied_to(self.silver.read_days(days))

    def commit(self) -> None:
        """Write the changes. Insert-only partitions are appended to without being read."""
        needs_rewrite = self.silver.partition_of_row().isin(self.partitions)
        if self.partitions:
            merged = self._applied_to(self.silver.read(self.partitions))
            self.silver.replace_partitions(
                merged.filter(needs_rewrite), self.partitions
            )
        self.silver.append(self.winners.filter(~needs_rewrite))
        log.info("rewrote %d partitions of %s", len(self.partitions), self.silver.path)

    def _applied_to(self, stored: DataFrame) -> DataFrame:
        retained = skew_join(stored, self.outdated, self.outdated.columns, "left_anti")
        return retained.select(*stored.columns).union(
            self.winners.select(*stored.columns)
        )


def merge_batch(deliveries: DataFrame, silver: ParquetTable) -> EventChanges:
    """Clean raw deliveries and upsert them into silver by event ID. The merge is idempotent."""
    scratch = Scratch(silver.spark)
    changes = find_changes(scratch.keep(clean(deliveries)), silver, scratch)
    changes.commit()
    return changes


def find_changes(
    batch: DataFrame, silver: ParquetTable, scratch: Scratch
) -> EventChanges:
    """Diff a cleaned batch against silver, keeping each event's first version by ``DEDUP_ORDER``.

    An event ID index identifies the partitions to read, regardless of their age. IDs that an
    interrupted merge left in two partitions are also deduplicated.
    """
    partitions = KeyIndex(silver, ["event_id"]).partitions_holding(batch)
    existing = silver.read(partitions).join(
        batch.select("event_id"), "event_id", "left_semi"
    )
    versions = existing.withColumn("stored", lit(True)).unionByName(
        batch.select(*SILVER_EVENT_SCHEMA.names, lit(False).alias("stored"))
    )
    event_window = Window.partitionBy("event_id")
    is_preferred = (
        row_number().over(event_window.orderBy(*DEDUP_ORDER, desc("stored"))) == 1
    )
    stored_count = count_if("stored").over(event_window)
    outcome = (
        when(~is_preferred, when(col("stored"), "removed"))
        .when(stored_count == 0, "inserted")
        .when(~col("stored") | (stored_count > 1), "updated")
    )
    changes = (
        versions.withColumn("outcome", outcome).dropna(subset="outcome").drop("stored")
    )
    return EventChanges.of(silver, changes, scratch)


def find_user_deletions(
    users: DataFrame, silver: ParquetTable, scratch: Scratch
) -> EventChanges:
    """Build a change set that deletes all events for the given users, including undated ones."""
    events = filter_by_keys(silver.read(), users, "user_id").withColumn(
        "outcome", lit("removed")
    )
    return EventChanges.of(silver, events, scratch, key="user_id")
