"""Sessionization over pre-aggregated time slots, without sorting individual events.

Events are bucketed into *slots* no longer than the inactivity gap, so a user's events in one slot
all belong to the same session. Slots are aggregated before the shuffle, and only the aggregates
are sorted per user: at most 144 per day, regardless of event volume. This is the cheapest way to
compute session totals or look up the sessions of a few events, and it is safe for hot users.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, pmod, to_date, when

from footfall.functions.events import has_event_time
from footfall.functions.measures import Measure
from footfall.functions.times import DAY_SECONDS, epoch_seconds, seconds_between
from footfall.operators.skew import so_far
from footfall.schemas import SESSION_GAP_SECONDS, SESSION_KEY

SLOT_SECONDS = 600
SLOT_KEY = ("user_id", "slot")


def event_slot(gap_seconds: int = SESSION_GAP_SECONDS) -> Column:
    """Return the start of the event's slot in epoch seconds. Slots never cross an hour boundary."""
    if not 1 <= gap_seconds <= DAY_SECONDS:
        raise ValueError(
            f"the inactivity gap must be from a second to a day, not {gap_seconds} s"
        )
    width = (
        SLOT_SECONDS
        if gap_seconds >= SLOT_SECONDS
        else math.gcd(SLOT_SECONDS, gap_seconds)
    )
    unix_time = epoch_seconds("event_ts")
    return (unix_time - pmod(unix_time, lit(width))).alias("slot")


def user_slot_window() -> WindowSpec:
    """Return a window partitioned by user and ordered by slot."""
    return Window.partitionBy("user_id").orderBy("slot")


def session_start_time(window: WindowSpec, start_col: str, gap_seconds: int) -> Column:
    """Return each row's session start time, derived from ``pause`` and ``start_col``."""
    return F.max(when(_is_new_session(gap_seconds), col(start_col))).over(
        so_far(window)
    )


def mark_sessions(
    df: DataFrame, window: WindowSpec, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Sessionize events or slots, each spanning ``start_col`` to ``end_col``, by inactivity gap.

    Adds ``pause`` (seconds since the previous row), ``opens`` (whether the row starts a session),
    ``session_start`` and ``session_num``.
    """
    starts_session = _is_new_session(gap_seconds)
    return df.withColumn(
        "pause", seconds_between(lag(end_col).over(window), start_col)
    ).withColumns(
        {
            "opens": starts_session,
            "session_start": session_start_time(window, start_col, gap_seconds),
            "session_num": count_if(starts_session).over(so_far(window)),
        }
    )


def build_session_slots(
    events: DataFrame, /, gap_seconds: int = SESSION_GAP_SECONDS, **measures: Measure
) -> DataFrame:
    """Aggregate by user and slot, with ``first_ts``, ``last_ts``, measures and session columns."""
    slots = events.filter(has_event_time()).groupBy("user_id", event_slot(gap_seconds))
    slots = slots.agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        *[measure.over_events().alias(name) for name, measure in measures.items()],
    )
    return mark_sessions(slots, user_slot_window(), "first_ts", "last_ts", gap_seconds)


def aggregate_session_totals(
    events: DataFrame, /, gap_seconds: int = SESSION_GAP_SECONDS, **measures: Measure
) -> DataFrame:
    """Return each timestamped session's key, end time, duration, start date ``dt`` and measures."""
    sessions = build_session_slots(events, gap_seconds, **measures).groupBy(
        *SESSION_KEY
    )
    sessions = sessions.agg(
        F.max("last_ts").alias("session_end"),
        *[measure.combine(name).alias(name) for name, measure in measures.items()],
    )
    return with_duration_and_day(sessions)


def join_session(
    df: DataFrame,
    events: DataFrame,
    /,
    gap_seconds: int = SESSION_GAP_SECONDS,
    **measures: Measure,
) -> DataFrame:
    """Join session attributes onto the timestamped rows of ``df``, a subset or all of ``events``.

    Adds ``slot``, ``session_start``, ``session_num`` and the session-level measures. Filter ``df``
    first: it is the only input shuffled at event level.
    """
    window = Window.partitionBy(*SESSION_KEY)
    lookup = build_session_slots(events, gap_seconds, **measures).select(
        *SLOT_KEY,
        "session_start",
        "session_num",
        *[
            measure.combine(name).over(window).alias(name)
            for name, measure in measures.items()
        ],
    )
    df = df.filter(has_event_time()).withColumn("slot", event_slot(gap_seconds))
    return df.join(lookup, list(SLOT_KEY))


def with_duration_and_day(sessions: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and the session start date ``dt``."""
    duration = seconds_between("session_start", "session_end")
    return sessions.withColumns(
        {"duration_seconds": duration, "dt": to_date("session_start")}
    )


def _is_new_session(gap_seconds: int) -> Column:
    return col("pause").isNull() | (col("pause") > gap_seconds)
