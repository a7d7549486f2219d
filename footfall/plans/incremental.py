"""Incrementally update sessions and daily metrics from event batches, including late arrivals.

An inserted or deleted event affects its user's days that fall within the inactivity gap of it.
Only sessions overlapping an affected user-day can change, and all their events fall on those days
or on days spanned by the stored sessions that overlap them.

Jobs in this module write silver last, so a rerun after an interruption detects the same changes
and repeats the refresh. Writing silver first could leave gold permanently stale.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    greatest,
    size,
    struct,
    to_date,
    when,
)

from footfall.functions.times import (
    DAY_SECONDS,
    date_literal,
    days_spanned,
    is_in_dates,
    time_literal,
)
from footfall.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from footfall.operators.daily import daily_metrics
from footfall.operators.sessions import SESSION_INPUT_COLUMNS, session_facts
from footfall.operators.skew import filter_by_keys
from footfall.plans.loading import FactTables, load_days, load_session_days, upsert_days
from footfall.plans.merge import EventChanges, find_changes, find_user_deletions
from footfall.plans.user_days import DayReader, UserDays
from footfall.schemas import SESSION_FACTS_SCHEMA, SESSION_GAP_SECONDS, SESSION_KEY
from footfall.sources.lake import GoldTables, ParquetTable
from footfall.workspace import Scratch

log = logging.getLogger(__name__)

_SESSION_METRIC_COLUMNS = ("session_end", "num_events", "pages_viewed", "converted")
_MAX_SCANS = 3


@dataclass(frozen=True)
class SessionRefresh:
    """The result of an incremental session refresh.

    Attributes:
        compared: The key of each compared session, with ``old`` and ``new`` structs of its metrics.
        days: The dates whose daily metrics may have changed.
    """

    compared: DataFrame
    days: frozenset[date]

    def changes(self) -> DataFrame:
        """Return change records with new metrics for inserts and updates, and old ones for deletes."""
        differs = [
            col(f"old.{name}") != col(f"new.{name}") for name in _SESSION_METRIC_COLUMNS
        ]
        change_type = (
            when(col("old").isNull(), "insert")
            .when(col("new").isNull(), "delete")
            .when(greatest(*differs), "update")
        )
        metrics = [
            coalesce("new", "old")[name].alias(name) for name in _SESSION_METRIC_COLUMNS
        ]
        classified = self.compared.select(
            *SESSION_KEY, *metrics, change_type.alias("change_type")
        )
        return classified.dropna(subset="change_type")


def run_initial_load(
    events: DataFrame,
    sessions: ParquetTable,
    daily: ParquetTable | None = None,
    facts: FactTables | None = None,
) -> None:
    """Run a full load of the session facts and, if provided, the daily and fact tables.

    The daily table is written last, so any row in it indicates that all other writes completed.
    """
    sessions.replace(session_facts(events))
    if facts:
        load_session_days(sessions.read(), facts.sessions)
        upsert_days(daily_metrics(sessions.read()), facts.daily_metrics)
    if daily:
        daily.replace(daily_metrics(sessions.read()))


def run_incremental(
    raw_events: DataFrame,
    silver: ParquetTable,
    gold: GoldTables,
    facts: FactTables | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> frozenset[date]:
    """Merge raw events into silver, update gold and any fact tables, and return the affected dates.

    This is the daily job for histories too large to recompute. The first run bootstraps gold from
    the existing silver table and loads all of its dates.
    """
    if gold.daily_metrics.read().isEmpty():
        run_initial_load(silver.read(), *gold, facts)
    with Scratch(silver.spark) as scratch:
        changes = find_changes(scratch.keep(clean(raw_events, rules)), silver, scratch)
        return apply_changes(changes, *gold, scratch, facts).days


def apply_batch(
    raw_events: DataFrame,
    silver: ParquetTable,
    sessions: ParquetTable,
    daily: ParquetTable | None = None,
) -> SessionRefresh:
    """Merge raw events into silver and refresh the sessions and the optional daily table."""
    scratch = Scratch(silver.spark)
    changes = find_changes(scratch.keep(clean(raw_events)), silver, scratch)
    return apply_changes(changes, sessions, daily, scratch)


def erase_users(
    users: DataFrame,
    silver: ParquetTable,
    sessions: ParquetTable,
    daily: ParquetTable | None = None,
    facts: FactTables | None = None,
) -> SessionRefresh:
    """Delete all events for each ``user_id`` from silver and its downstream tables.

    Used for erasure requests and crawler removal. Does not modify the bronze zone or stored
    sessions whose events are no longer in silver.
    """
    scratch = Scratch(silver.spark)
    return apply_changes(
        find_user_deletions(users, silver, scratch), sessions, daily, scratch, facts
    )


def apply_changes(
    changes: EventChanges,
    sessions: ParquetTable,
    daily: ParquetTable | None,
    scratch: Scratch,
    facts: FactTables | None = None,
) -> SessionRefresh:
    """Apply event changes to sessions and any daily and fact tables, then commit them to silver."""
    refresh = refresh_sessions(sessions, changes.read_days, changes.rows, scratch)
    if daily:
        refresh_daily_metrics(daily, sessions, refresh.days)
    if facts:
        load_days(GoldTables(sessions, daily), facts, refresh.days)
    changes.commit()
    log.info("the changed events touched %d days", len(refresh.days))
    return refresh


def refresh_sessions(
    table: ParquetTable,
    read_events: DayReader,
    changed_events: DataFrame,
    scratch: Scratch,
) -> SessionRefresh:
    """Update stored session facts, overwriting only the date partitions with changed sessions.

    Args:
        table: The session facts table as it was before the change.
        read_events: Reads the events with the change applied.
        changed_events: The inserted or deleted events.
        scratch: Stores intermediate results, including the returned comparison.
    """
    affected = UserDays.around(
        changed_events, -SESSION_GAP_SECONDS, SESSION_GAP_SECONDS, scratch
    )
    existing, events = _read_affected_sessions_and_events(
        table, read_events, affected, scratch
    )
    recomputed = affected.overlapping(session_facts(events))

    metrics = struct(
        *[name for name in SESSION_FACTS_SCHEMA.names if name not in SESSION_KEY]
    )
    old = existing.select(*SESSION_KEY, metrics.alias("old"))
    new = recomputed.select(*SESSION_KEY, metrics.alias("new"))
    is_changed = ~col("old").eqNullSafe(col("new"))
    start_day = to_date("session_start")
    compared, stats = scratch.keep_measured(
        old.join(new, list(SESSION_KEY), "full"),
        started=collect_set(start_day),
        differing=collect_set(when(is_changed, start_day)),
    )
    if days := stats["differing"]:
        changed_sessions = compared.filter(is_changed)
        unchanged = table.read_days(days).join(
            changed_sessions, list(SESSION_KEY), "left_anti"
        )
        upserts = changed_sessions.dropna(subset="new").select(*SESSION_KEY, "new.*")
        table.replace_days(unchanged.unionByName(upserts), days)
    # Include unchanged sessions: an interrupted run may have written them but not their daily metrics.
    return SessionRefresh(compared, affected.days.union(stats["started"]))


def _read_affected_sessions_and_events(
    table: ParquetTable, read_events: DayReader, affected: UserDays, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the stored sessions overlapping the ``affected`` user-days, and the events for both.

    A continuously active account has one session spanning the entire history. Dates covered only
    by such long sessions are filtered to those sessions' users.
    """
    session_days = days_spanned("session_start", "session_end")
    is_long = size(session_days) > 2
    existing, stats = scratch.keep_measured(
        affected.overlapping(read_sessions_for_days(table, affected.days)),
        short=collect_set(when(~is_long, session_days)),
        long=collect_set(when(is_long, session_days)),
    )
    base_days = affected.days.union(*stats["short"])
    extra_days = set().union(*stats["long"]) - base_days
    events = read_events(base_days).filter(is_in_dates("dt", base_days))
    if extra_days:
        extra_events = read_events(extra_days).filter(is_in_dates("dt", extra_days))
        events = events.unionByName(
            filter_by_keys(extra_events, existing.filter(is_long), "user_id")
        )
    scope = affected.plus(
        existing.select("user_id", explode(session_days).alias("dt")),
        base_days | extra_days,
    )
    # Sessionization reads its input more than once; materialize to avoid repeating upstream joins.
    return existing, scratch.keep(scope.select(events).select(*SESSION_INPUT_COLUMNS))


def refresh_daily_metrics(
    daily: ParquetTable, sessions: ParquetTable, days: Collection[date]
) -> None:
    """Recompute metrics for ``days`` from stored sessions, deleting dates with no events left."""
    if days:
        metrics = daily_metrics(read_sessions_for_days(sessions, days))
        daily.replace_days(metrics.filter(is_in_dates("dt", days)), days)


def read_sessions_for_days(table: ParquetTable, days: Collection[date]) -> DataFrame:
    """Read a superset of the stored sessions overlapping ``days``, regardless of start date.

    Later partitions are pruned, and older files are skipped unless they hold an overlapping session.
    Distant dates are scanned separately, so one outlier timestamp does not force a full scan.
    """
    sessions, days = table.read(), sorted(days)
    if not days:
        return sessions.limit(0)
    gaps = {i: (days[i] - days[i - 1]).days for i in range(1, len(days))}
    largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_SCANS - 1]
    boundaries = [0, *sorted(i for i in largest_gap_indices if gaps[i] > 1), len(days)]
    scans = []
    for start, stop in pairwise(boundaries):
        scan = sessions.filter(col("session_end") >= time_literal(days[start]))
        scan = scan.filter(col("dt") <= date_literal(days[stop - 1]))
        scan = scan.filter(col("dt") > date_literal(days[start - 1])) if start else scan
        # Parquet predicate pushdown works on numeric columns but not on TIMESTAMP_NTZ.
        is_recent = col("dt") >= date_sub(date_literal(days[start]), 1)
        is_long = col("duration_seconds") > DAY_SECONDS
        scans += [scan.filter(is_recent), scan.filter(~is_recent & is_long)]
    return reduce(DataFrame.union, scans)
