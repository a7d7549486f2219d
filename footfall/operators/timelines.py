"""Ordered per-user event timelines, for analyses that need event-level detail.

For most users the best plan is a single shuffle and a window. That plan would send a hot user, such
as a shared account or crawler, to one task, so ``apply_per_user`` detects hot users from a sample
and routes them to a skew-tolerant path where each task sorts only a short time range. Both paths
return the same rows: sampling affects only how the work is partitioned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    grouping,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.events import EVENT_ORDER, has_event_time
from footfall.functions.measures import Measure
from footfall.operators.skew import skew_join, with_adjacent_row, with_row_number
from footfall.operators.slots import SLOT_KEY, join_session, mark_sessions, event_slot
from footfall.schemas import SESSION_GAP_SECONDS, SESSION_KEY
from footfall.workspace import materialize

# Minimum event count for a hot user, who must also exceed the average shuffle partition size.
HOT_USER_MIN_EVENTS_SETTING = "spark.footfall.busyUser.minEvents"

_DEFAULT_HOT_USER_MIN_EVENTS = 25_000
_SAMPLED_EVENTS_PER_HOT_USER = 100
_MAX_HOT_USERS = 10_000

EventPruner = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Timelines:
    """Timeline operations for users whose events fit in a single task."""

    events: DataFrame
    gap_seconds: int

    def with_session(self, **measures: Measure) -> DataFrame:
        """Return timestamped events with ``session_start``, ``session_num`` and session measures."""
        window = Window.partitionBy(*SESSION_KEY)
        totals = {
            name: measure.over_events().over(window)
            for name, measure in measures.items()
        }
        return self._marked(
            self.events.filter(has_event_time()), "event_ts"
        ).withColumns(totals)

    def with_session_number(self) -> DataFrame:
        """Add ``session_num`` to all events. Each undated event is its own session, numbered first."""
        # Only undated events need their ID as a sort key, so avoid shuffling it for the rest.
        df = self.events.withColumn(
            "undated_id", when(~has_event_time(), col("event_id"))
        )
        return self._marked(df, "event_ts", "undated_id").drop(
            "session_start", "undated_id"
        )

    def with_next(self, df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
        """Add a ``next`` struct of ``columns`` from the user's or session's following row."""
        return self._with_adjacent(df, "next", lead, keys, columns)

    def with_previous(
        self, df: DataFrame, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        """Add a ``previous`` struct of ``columns`` from the user's or session's preceding row."""
        return self._with_adjacent(df, "previous", lag, keys, columns)

    def thinned(
        self, df: DataFrame, keys: Sequence[str], prune: EventPruner
    ) -> DataFrame:
        """Prune ``df`` to a size that can be sorted per user or session; a no-op for regular users.

        ``prune(df, block_keys)`` must keep a bounded number of rows per value of the ``block_keys``
        columns, which split each ``keys`` group into contiguous blocks of events.
        """
        return df

    def _marked(self, df: DataFrame, *order_by: str) -> DataFrame:
        window = Window.partitionBy("user_id").orderBy(*order_by)
        sessionized = mark_sessions(
            df, window, "event_ts", "event_ts", self.gap_seconds
        )
        return sessionized.drop("pause", "opens")

    def _with_adjacent(self, df, output_col, offset_fn, keys, columns) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*EVENT_ORDER)
        return df.withColumn(output_col, offset_fn(struct(*columns)).over(window))


@dataclass(frozen=True)
class HotUserTimelines(Timelines):
    """Slot-partitioned timeline operations for users with too many events for one task.

    Attributes:
        crowded: Whether any single slot is too large, e.g. due to constant or invalid timestamps.
            If so, events are sorted in evenly sized range partitions, at the cost of a shuffle.
    """

    crowded: bool

    def with_session(self, **measures: Measure) -> DataFrame:
        return join_session(self.events, self.events, self.gap_seconds, **measures)

    def with_session_number(self) -> DataFrame:
        undated = self.events.filter(~has_event_time())
        # Safe to broadcast: one row per hot user, bounded by _MAX_HOT_USERS.
        undated_counts = broadcast(undated.groupBy("user_id").count())
        dated = offset_session_numbers(
            self.with_session().drop("session_start"), undated_counts
        )
        undated = with_row_number(undated, "session_num", ["user_id"], ["event_id"])
        return dated.unionByName(undated, allowMissingColumns=True)

    def thinned(
        self, df: DataFrame, keys: Sequence[str], prune: EventPruner
    ) -> DataFrame:
        df, block_col = self._in_pieces(df)
        return prune(df, [*keys, block_col])

    def _with_adjacent(self, df, output_col, offset_fn, keys, columns) -> DataFrame:
        df, block_col = self._in_pieces(df)
        return with_adjacent_row(
            df, output_col, offset_fn, columns, keys, block_col, EVENT_ORDER
        )

    def _in_pieces(self, df: DataFrame) -> tuple[DataFrame, str]:
        if "slot" not in df.columns:
            df = df.withColumn("slot", event_slot(self.gap_seconds))
        if not self.crowded:
            return df, "slot"
        ranged = df.repartitionByRange("user_id", *EVENT_ORDER)
        return ranged.withColumn("stretch", spark_partition_id()), "stretch"


def apply_per_user(
    events: DataFrame,
    transform: Callable[[Timelines], DataFrame],
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Apply ``transform`` separately to regular users and any hot users, and union the results.

    Each output row must depend on a single user, unless the caller re-aggregates the results.
    """
    hot_users, has_hot_slot = find_busy_users(events, gap_seconds)
    if not hot_users:
        return transform(Timelines(events, gap_seconds))
    is_hot = col("user_id").isin(hot_users)
    regular_df = transform(Timelines(events.filter(~is_hot), gap_seconds))
    # The hot-user path reads its events several times; materialize to avoid repeated full scans.
    hot_df = transform(
        HotUserTimelines(materialize(events.filter(is_hot)), gap_seconds, has_hot_slot)
    )
    return regular_df.union(hot_df.select(*regular_df.columns))


def with_next_user_event(events: DataFrame, *columns: str) -> DataFrame:
    """Return timestamped events with a ``next`` struct of ``columns`` from the user's next event."""
    dated = events.filter(has_event_time())
    return apply_per_user(
        dated,
        lambda timelines: timelines.with_next(timelines.events, ["user_id"], *columns),
    )


def offset_session_numbers(df: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Offset ``session_num`` by each user's ``count`` of earlier sessions in ``prior_counts``."""
    session_num = col("session_num") + zeroifnull("taken")
    df = skew_join(
        df, prior_counts.withColumnRenamed("count", "taken"), ["user_id"], "left"
    )
    return df.withColumn("session_num", session_num).drop("taken")


def find_busy_users(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> tuple[list[str], bool]:
    """Return hot user IDs found by sampling, and whether any single slot reaches the threshold."""
    conf = events.sparkSession.conf
    min_events = int(
        conf.get(HOT_USER_MIN_EVENTS_SETTING, str(_DEFAULT_HOT_USER_MIN_EVENTS))
    )
    num_partitions = min(int(conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_USERS)
    fraction = min(_SAMPLED_EVENTS_PER_HOT_USER / min_events, 1.0)
    sample = events.select("user_id", "event_ts").sample(fraction, seed=0)
    counts = sample.select("user_id", event_slot(gap_seconds)).rollup(*SLOT_KEY)
    counts = counts.agg(
        count("*").alias("events"), (grouping("slot") == 0).alias("is_slot")
    )
    # The grand total sorts first; at most ``num_partitions`` users and as many slots can be hot.
    top_groups = counts.orderBy(desc("events")).take(1 + 2 * num_partitions)
    threshold = max(
        min_events * fraction,
        top_groups[0].events / num_partitions if top_groups else 0,
    )
    hot_groups = [
        row for row in top_groups if row.user_id is not None and row.events >= threshold
    ]
    return sorted({row.user_id for row in hot_groups}), any(
        row.is_slot for row in hot_groups
    )
