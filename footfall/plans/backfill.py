"""Backfill the gold tables for a date range."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, when

from footfall.functions.times import date_range, seconds_between, time_literal
from footfall.operators.daily import daily_metrics
from footfall.operators.sessions import (
    session_facts,
    stable_session_key,
    with_session_key,
)
from footfall.operators.skew import filter_by_keys
from footfall.operators.slots import aggregate_session_totals
from footfall.operators.timelines import offset_session_numbers
from footfall.schemas import SESSION_GAP_SECONDS
from footfall.sources.lake import GoldTables
from footfall.workspace import Scratch

log = logging.getLogger(__name__)

_ONE_DAY = timedelta(days=1)


def backfill(
    silver: DataFrame,
    gold: GoldTables,
    start: date,
    end: date,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Overwrite sessions and daily metrics for only the dates ``start`` to ``end``, inclusive.

    The result matches a full recompute, but only the silver partitions around the range are read.
    Session numbering continues from the user's earlier stored sessions. Keys outside the range are
    preserved, so a session that collides with one is keyed by user and start time instead.
    """
    days = date_range(start, end)
    in_range = col("dt").between(start, end)
    with Scratch(silver.sparkSession) as scratch:
        events = _read_backfill_events(silver, start, end, gap_seconds, scratch)
        facts = scratch.keep(session_facts(events, gap_seconds))
        prior_sessions = gold.sessions.read().filter(
            col("dt").isNull() | (col("dt") < start)
        )
        offsets = prior_sessions.groupBy("user_id").count()
        sessions = with_session_key(
            offset_session_numbers(_renumber_sessions(facts.filter(in_range)), offsets)
        )
        retained_sessions = gold.sessions.read().filter(~in_range.eqNullSafe(True))
        gold.sessions.replace_days(
            _resolve_key_collisions(sessions, retained_sessions), days
        )
        gold.daily_metrics.replace_days(daily_metrics(facts).filter(in_range), days)
    log.info("rebuilt the %d days from %s to %s", len(days), start, end)


def _read_backfill_events(
    silver: DataFrame, start: date, end: date, gap_seconds: int, scratch: Scratch
) -> DataFrame:
    """Read the range padded by a day on each side, plus the rest of any session still open.

    The preceding day identifies sessions that started before the range. The lookahead doubles on
    each iteration and covers only users with an open session that started within the range.
    """
    scan_end, step = end + _ONE_DAY, _ONE_DAY
    events = recent_events = silver.filter(
        col("dt").between(start - _ONE_DAY, scan_end)
    )
    starts_in_range = col("dt").between(start, end)
    while True:
        is_open = (
            seconds_between("session_end", time_literal(scan_end + _ONE_DAY))
            <= gap_seconds
        )
        open_sessions = aggregate_session_totals(recent_events, gap_seconds).filter(
            starts_in_range & is_open
        )
        users, stats = scratch.keep_measured(
            open_sessions.select("user_id"), count=count("*")
        )
        if not stats["count"]:
            return events
        user_events = filter_by_keys(silver, users, "user_id")
        in_lookahead = col("dt").between(scan_end + _ONE_DAY, scan_end + step)
        events = events.unionByName(user_events.filter(in_lookahead))
        scan_end, step = scan_end + step, step * 2
        recent_events = user_events.filter(col("dt").between(end, scan_end))


def _resolve_key_collisions(
    sessions: DataFrame, retained_sessions: DataFrame
) -> DataFrame:
    key = "derived_session_key"
    existing_keys = retained_sessions.select(key, lit(True).alias("taken")).distinct()
    resolved_key = when(col("taken"), stable_session_key()).otherwise(col(key))
    return sessions.join(existing_keys, key, "left").withColumn(key, resolved_key)


def _renumber_sessions(sessions: DataFrame) -> DataFrame:
    session_num = row_number().over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    return sessions.withColumn("session_num", session_num)
