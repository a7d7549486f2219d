"""Data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import quality
from footfall.plans.gate import check_silver, check_tables
from footfall.queries import sql
from footfall.sources.inputs import (
    processed_events,
    stored_daily_metrics,
    stored_sessions,
)


def warehouse_quality_gate(
    spark: SparkSession, sf_dir: str, enforce: bool = False
) -> DataFrame:
    """Return the quality report for session keys, funnel monotonicity and active user counts."""
    sessions = stored_sessions(spark, sf_dir)
    daily = stored_daily_metrics(spark, sf_dir)
    return check_tables(sessions, daily, enforce).report


GATE_REPORT_SQL = """
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'duplicate_session_keys' AS check_name, count(*) AS violations
        FROM (SELECT 1 FROM stored_sessions GROUP BY derived_session_key HAVING count(*) > 1)
        UNION ALL
        SELECT 'funnel_not_monotonic', count(*) FROM stored_daily_metrics
        WHERE sessions_with_page_view < sessions_with_click
           OR sessions_with_click < sessions_with_add_to_cart
           OR sessions_with_add_to_cart < sessions_with_purchase
        UNION ALL
        SELECT 'invalid_daily_active_users', count(*) FROM stored_daily_metrics
        WHERE coalesce(daily_active_users, 0) <= 0)
"""


def silver_quality_gate(
    spark: SparkSession, sf_dir: str, enforce: bool = False
) -> DataFrame:
    """Return the silver quality report for IDs, required fields, timestamps and partitions."""
    return check_silver(processed_events(spark, sf_dir), enforce).report


SILVER_REPORT_SQL = f"""
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'duplicate_event_ids' AS check_name, count(*) AS violations
        FROM (SELECT 1 FROM processed_events GROUP BY event_id HAVING count(*) > 1)
        UNION ALL
        SELECT 'missing_required_field', count(*) FROM processed_events
        WHERE event_id IS NULL OR user_id IS NULL OR "timestamp" IS NULL OR event_type IS NULL
        UNION ALL
        SELECT 'time_differs_from_text', count(*) FROM processed_events
        WHERE event_ts IS DISTINCT FROM {sql.EVENT_TIME}
        UNION ALL
        SELECT 'wrong_partition', count(*) FROM processed_events
        WHERE dt IS DISTINCT FROM event_ts::DATE
           OR "hour" IS DISTINCT FROM strftime(event_ts, '%H'))
"""


def dq_duplicate_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate session keys, distinguishing exact duplicates from conflicting versions."""
    return quality.duplicate_sessions(stored_sessions(spark, sf_dir))


DUPLICATE_SESSIONS_SQL = """
    SELECT derived_session_key, sum(copies)::BIGINT AS copies, count(*) AS versions,
           min(session_start) AS first_start, max(session_start) AS last_start
    FROM (SELECT *, count(*) AS copies FROM stored_sessions GROUP BY ALL)
    GROUP BY 1 HAVING sum(copies) > 1
"""


def dq_bad_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days that fail funnel or active-user checks, with the offending values."""
    return quality.bad_days(stored_daily_metrics(spark, sf_dir))


BAD_DAYS_SQL = """
    SELECT dt, rule_name, observed, allowed
    FROM stored_daily_metrics, (VALUES
        ('click_over_page_view', sessions_with_click, sessions_with_page_view),
        ('add_to_cart_over_click', sessions_with_add_to_cart, sessions_with_click),
        ('purchase_over_add_to_cart', sessions_with_purchase, sessions_with_add_to_cart)
    ) AS rules(rule_name, observed, allowed)
    WHERE observed > allowed
    UNION ALL
    SELECT dt, 'invalid_daily_active_users', daily_active_users, NULL
    FROM stored_daily_metrics WHERE coalesce(daily_active_users, 0) <= 0
"""


def dq_session_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored sessions that are internally inconsistent or violate the inactivity timeout."""
    return quality.session_integrity(stored_sessions(spark, sf_dir))


SESSION_INTEGRITY_SQL = """
    WITH dated AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no
        FROM (SELECT DISTINCT * FROM stored_sessions
              WHERE session_start IS NOT NULL AND session_end IS NOT NULL))
    SELECT * FROM (
        SELECT derived_session_key, session_start, session_end, unnest([
            CASE WHEN session_end < session_start THEN 'ends_before_start' END,
            CASE WHEN duration_seconds IS DISTINCT FROM
                      date_diff('second', session_start, session_end) THEN 'wrong_duration' END,
            CASE WHEN dt IS DISTINCT FROM session_start::DATE THEN 'wrong_day' END,
            CASE WHEN num_events < 1 OR pages_viewed NOT BETWEEN 0 AND num_events
                 THEN 'bad_counts' END,
            CASE WHEN EXISTS (
                     FROM dated other
                     WHERE other.user_id = this.user_id AND other.row_no <> this.row_no
                       AND other.session_start <= this.session_start
                       AND other.session_end >= this.session_start - INTERVAL 1800 SECOND)
                 THEN 'too_close' END]) AS rule_name
        FROM dated this)
    WHERE rule_name IS NOT NULL
"""


def dq_silent_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find site-wide gaps in events, which may indicate missing files or an outage."""
    return quality.silent_periods(processed_events(spark, sf_dir))


SILENT_PERIODS_SQL = """
    SELECT *, date_diff('second', silent_from, silent_until) AS silent_seconds,
           greatest(date_diff('hour', silent_from, silent_until) - 1, 0) AS empty_hours
    FROM (SELECT event_ts AS silent_from, lead(event_ts) OVER (ORDER BY event_ts) AS silent_until
          FROM processed_events WHERE event_ts IS NOT NULL)
    WHERE silent_seconds > 1800
"""


def warehouse_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile stored and recomputed sessions to find days that need loading or lack a source."""
    stored = stored_sessions(spark, sf_dir)
    events = processed_events(spark, sf_dir)
    return quality.reconcile_sessions(stored, events)


RECONCILIATION_SQL = f"""
    {sql.with_sessions()}
    SELECT *, CASE WHEN stored_rows = 0 THEN 'not_loaded'
                   WHEN computed_sessions = 0 THEN 'no_source'
                   WHEN stored_rows = computed_sessions AND stored_events = computed_events
                       THEN 'match'
                   ELSE 'differs' END AS status
    FROM (SELECT dt, count(*) FILTER (loaded) AS stored_rows,
                 sum(if(loaded, num_events, 0))::BIGINT AS stored_events,
                 count(*) FILTER (NOT loaded) AS computed_sessions,
                 sum(if(loaded, 0, num_events))::BIGINT AS computed_events
          FROM (SELECT dt, num_events, true AS loaded FROM stored_sessions WHERE dt IS NOT NULL
                UNION ALL SELECT dt, num_events, false FROM sessions)
          GROUP BY dt)
"""


def daily_metric_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag outliers in daily users, sessions and conversion rate against the previous 28 days."""
    return quality.metric_anomalies(stored_daily_metrics(spark, sf_dir))


METRIC_ANOMALIES_SQL = """
    WITH series AS (
        SELECT dt, metric, max(figure) AS metric_value
        FROM stored_daily_metrics, (VALUES
            ('daily_active_users', daily_active_users::DOUBLE),
            ('total_sessions', total_sessions),
            ('purchase_conversion_rate', purchase_conversion_rate)) AS metrics(metric, figure)
        WHERE dt IS NOT NULL AND figure IS NOT NULL
        GROUP BY 1, 2)
    SELECT *, coalesce(baseline_stddev > 0
                       AND abs(metric_value - baseline_mean) > 3 * baseline_stddev,
                       false) AS anomaly
    FROM (SELECT this.*, count(past.dt) AS baseline_days,
                 CASE WHEN baseline_days >= 14 THEN avg(past.metric_value) END AS baseline_mean,
                 CASE WHEN baseline_days >= 14 THEN stddev(past.metric_value) END AS baseline_stddev
          FROM series this
          LEFT JOIN series past
                 ON past.metric = this.metric AND past.dt BETWEEN this.dt - 28 AND this.dt - 1
          GROUP BY 1, 2, 3)
"""
