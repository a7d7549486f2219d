"""Sessions: a user's runs of events without a pause longer than the inactivity gap.

The source's own ``session_id`` plays no part. A dated session is identified by ``user_id`` and
``session_start``. The gold table also numbers the sessions of each user; there, an event without a
time is a session of its own, and those take the first numbers in the order of their event ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    translate,
    when,
)

from footfall.functions.events import has_event_time, is_event_type
from footfall.functions.times import seconds_between
from footfall.operators.slots import with_duration_and_day
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import FUNNEL_STAGES, SESSION_FACTS_SCHEMA, SESSION_GAP_SECONDS

# Event columns required by ``session_facts``.
SESSION_INPUT_COLUMNS = ("user_id", "event_ts", "event_type", "page_url")


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add the time since the previous event, the session number and session key to each event."""

    def add_session_columns(users: Timelines) -> DataFrame:
        return users.with_previous(users.with_session_number(), ["user_id"], "event_ts")

    idle_seconds = seconds_between("previous.event_ts", "event_ts")
    sessionized = apply_per_user(events, add_session_columns, gap_seconds).select(
        *events.columns,
        col("previous.event_ts").alias("prev_event_ts"),
        (idle_seconds / 60).alias("minutes_since_prev"),
        (idle_seconds.isNull() | (idle_seconds > gap_seconds))
        .cast("int")
        .alias("is_new_session"),
        "session_num",
    )
    return with_session_key(sessionized)


def session_facts(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per timestamped session, with the columns of ``SESSION_FACTS_SCHEMA``."""
    events = events.select(*SESSION_INPUT_COLUMNS)
    facts = apply_per_user(
        events, lambda users: _aggregate_sessions(users.with_session()), gap_seconds
    )
    return facts.select(*SESSION_FACTS_SCHEMA.names)


def build_keyed_session_facts(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build session facts with a ``derived_session_key``, including sessions with no timestamp."""
    undated_id = when(~has_event_time(), col("event_id")).alias("event_id")
    events = events.select(*SESSION_INPUT_COLUMNS, undated_id)
    facts = apply_per_user(
        events,
        lambda users: _aggregate_sessions(users.with_session_number()),
        gap_seconds,
    )
    return with_session_key(facts).select(
        "derived_session_key", *SESSION_FACTS_SCHEMA.names
    )


def with_session_key(df: DataFrame) -> DataFrame:
    """Add ``derived_session_key``, formatted as ``<user_id>_<session_num>``."""
    key = concat("user_id", lit("_"), col("session_num").cast("string"))
    return df.withColumn("derived_session_key", key)


def stable_session_key() -> Column:
    """Return a unique ``<user_id>_<session_start>`` key that is independent of other sessions."""
    start = translate(col("session_start").cast("string"), " -:", "T")
    return concat_ws("_", "user_id", start)


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    sessions = sessionized.groupBy("user_id", "session_num").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        count("*").alias("num_events"),
        count_distinct("page_url").alias("pages_viewed"),
        *[F.max(is_event_type(stage)).alias(f"has_{stage}") for stage in FUNNEL_STAGES],
    )
    converted = col("has_purchase").cast("int")
    return with_duration_and_day(sessions).withColumn("converted", converted)
