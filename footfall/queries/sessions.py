"""Sessionization and session statistics queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import daily, session_stats
from footfall.operators.sessions import session_facts, sessionize
from footfall.queries import sql
from footfall.sources.inputs import processed_events, stored_sessions


def sessionize_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event with its derived session and the gap since the user's previous event."""
    return sessionize(
        processed_events(spark, sf_dir).select("event_id", "user_id", "event_ts")
    )


SESSIONIZED_EVENTS_SQL = f"""
    SELECT event_id, user_id, event_ts, prev_event_ts, minutes_since_prev, is_new_session,
           session_num, derived_session_key
    FROM {sql.KEYED_EVENTS}
"""


def daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily user, session, funnel and conversion metrics without writing a table."""
    return daily.daily_metrics(session_facts(processed_events(spark, sf_dir)))


DAILY_METRICS_SQL = f"{sql.with_sessions()} {sql.DAILY_METRICS}"


def session_gap_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare session metrics across inactivity timeouts."""
    return session_stats.compute_gap_sensitivity(processed_events(spark, sf_dir))


GAP_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""({sql.with_sessions(gap_seconds=minutes * 60)}
    SELECT {minutes} AS gap_minutes, count(*) AS sessions,
           count(*) FILTER (num_events = 1) AS single_event_sessions,
           count(*) FILTER (converted = 1) AS converting_sessions, max(num_events) AS max_events,
           avg(duration_seconds) AS avg_duration_seconds
    FROM sessions)""" for minutes in (5, 15, 30, 60, 720)
)


def source_session_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well source session IDs match the derived sessions."""
    return session_stats.compare_source_sessions(processed_events(spark, sf_dir))


SOURCE_SESSION_AGREEMENT_SQL = f"""
    {sql.with_sessions()}, uses AS (
        SELECT *, count(session_id) OVER (PARTITION BY session_id) AS sessions_with_tag
        FROM (SELECT DISTINCT user_id, session_start, session_id FROM tagged))
    SELECT session_start::DATE AS dt, count(*) AS sessions,
           count(*) FILTER (tags = 0) AS untagged_sessions,
           count(*) FILTER (tags > 1) AS multi_tag_sessions,
           count(*) FILTER (tags = 1 AND spread > 1) AS shared_tag_sessions,
           count(*) FILTER (tags = 1 AND spread = 1) AS matching_sessions
    FROM (SELECT session_start, count(session_id) AS tags, max(sessions_with_tag) AS spread
          FROM uses GROUP BY user_id, session_start)
    GROUP BY 1
"""


def session_stats_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate stored sessions by day, week, month and overall."""
    return session_stats.rollup_by_period(stored_sessions(spark, sf_dir))


PERIOD_ROLLUP_SQL = """
    WITH dated AS (SELECT DISTINCT *, min(dt) OVER () AS first_dt
                   FROM stored_sessions WHERE dt IS NOT NULL)
    SELECT grain, period_start::DATE AS period_start, count(*) AS total_sessions,
           count(DISTINCT user_id) AS users, avg(duration_seconds) AS avg_session_duration_seconds,
           avg(pages_viewed) AS avg_pages_per_session, sum(converted)::BIGINT AS converting_sessions
    FROM dated, (VALUES ('day', dt), ('week', date_trunc('week', dt)),
                        ('month', date_trunc('month', dt)), ('all', first_dt)
                ) AS periods(grain, period_start)
    GROUP BY 1, 2
"""


def session_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily duration percentiles for converting and non-converting sessions."""
    return session_stats.compute_duration_percentiles(processed_events(spark, sf_dir))


DURATION_PERCENTILES_SQL = f"""
    {sql.with_sessions()}
    SELECT dt, converted, n AS sessions, sorted[(50 * n + 99) // 100] AS p50_seconds,
           sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds,
           sorted[n] AS max_seconds
    FROM (SELECT dt, converted, count(*) AS n, list_sort(list(duration_seconds)) AS sorted
          FROM sessions GROUP BY 1, 2)
"""


def concurrent_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return session_stats.compute_hourly_concurrency(processed_events(spark, sf_dir))


CONCURRENCY_SQL = f"""
    {sql.with_sessions()}, seconds AS (
        SELECT *, count(*) OVER (PARTITION BY moment) AS open_then
        FROM (SELECT user_id, session_start,
                     unnest(generate_series(session_start, session_end, INTERVAL 1 SECOND))
                         AS moment
              FROM sessions))
    SELECT date_trunc('hour', moment) AS hour_start,
           count(DISTINCT (user_id, session_start)) AS open_sessions,
           max(open_then) AS peak_sessions, first(moment ORDER BY open_then DESC, moment) AS peak_at
    FROM seconds GROUP BY 1
"""
