"""Audience and user-level queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audience, users
from footfall.queries import sql
from footfall.sources.inputs import processed_events, stored_sessions


def hourly_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events, active users, new sessions and purchases per hour."""
    return audience.hourly_traffic(processed_events(spark, sf_dir))


HOURLY_TRAFFIC_SQL = f"""
    {sql.with_sessions()}, hourly AS (
        SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS events,
               count(DISTINCT user_id) AS active_users,
               count(*) FILTER (pause IS NULL OR pause > 1800) AS sessions_started,
               count(*) FILTER (event_type = 'purchase') AS purchases
        FROM tagged GROUP BY 1)
    SELECT this.*, coalesce(past.events, 0) AS events_week_before
    FROM hourly this LEFT JOIN hourly past ON past.hour_start = this.hour_start - INTERVAL 7 DAY
"""


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact DAU, rolling WAU and MAU, and stickiness (DAU/MAU) for each day."""
    return audience.rolling_active_users(processed_events(spark, sf_dir))


ROLLING_USERS_SQL = """
    WITH active AS (SELECT DISTINCT user_id, event_ts::DATE AS seen_on FROM processed_events)
    SELECT dt, count(DISTINCT user_id) FILTER (seen_on = dt) AS daily_active_users,
           count(DISTINCT user_id) FILTER (seen_on > dt - 7) AS weekly_active_users,
           count(DISTINCT user_id) AS monthly_active_users,
           daily_active_users / monthly_active_users AS stickiness
    FROM (SELECT DISTINCT seen_on AS dt FROM active) JOIN active ON seen_on BETWEEN dt - 29 AND dt
    GROUP BY dt
"""


def weekly_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for cohorts defined by first active week."""
    return audience.retention_cohorts(processed_events(spark, sf_dir))


RETENTION_SQL = """
    WITH weekly AS (
        SELECT user_id, event_type, date_trunc('week', event_ts)::DATE AS monday,
               min(date_trunc('week', event_ts)::DATE) OVER (PARTITION BY user_id) AS cohort_week
        FROM processed_events WHERE event_ts IS NOT NULL)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_number, cohort_users,
           count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
           active_users / cohort_users AS retention_rate
    FROM weekly
    JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY 1)
        USING (cohort_week)
    GROUP BY 1, 2, 3
"""


def user_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count weekly new, retained, returning and churned users from stored sessions and events."""
    stored = stored_sessions(spark, sf_dir)
    events = processed_events(spark, sf_dir)
    return audience.growth_accounting(stored, events)


GROWTH_ACCOUNTING_SQL = """
    WITH active AS (
        SELECT DISTINCT user_id, date_trunc('week', moment)::DATE AS week_start
        FROM (SELECT user_id, session_start AS moment FROM stored_sessions
              UNION ALL SELECT user_id, event_ts FROM processed_events)
        WHERE moment IS NOT NULL
    ), states AS (
        SELECT week_start, list_contains(mondays, week_start) AS here,
               list_contains(mondays, week_start - 7) AS here_before,
               list_min(mondays) = week_start AS is_new
        FROM (SELECT DISTINCT week_start FROM active),
             (SELECT list(week_start) AS mondays FROM active GROUP BY user_id))
    SELECT week_start, count(*) FILTER (here) AS active_users,
           count(*) FILTER (is_new) AS new_users,
           count(*) FILTER (here AND here_before) AS retained_users,
           count(*) FILTER (here AND NOT here_before AND NOT is_new) AS returning_users,
           count(*) FILTER (here_before AND NOT here) AS lost_users
    FROM states GROUP BY 1
"""


def user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one profile per user with tenure, activity, streaks, purchases and most viewed page."""
    return users.build_profiles(processed_events(spark, sf_dir))


PROFILES_SQL = f"""
    {sql.with_sessions()}, streaks AS (
        SELECT user_id, count(*) AS streak
        FROM (SELECT user_id,
                     dt - (row_number() OVER (PARTITION BY user_id ORDER BY dt))::INT AS run
              FROM (SELECT DISTINCT user_id, event_ts::DATE AS dt FROM tagged))
        GROUP BY user_id, run
    ), favourites AS (
        SELECT user_id, page_url AS top_page
        FROM tagged WHERE event_type = 'page_view' AND page_url IS NOT NULL
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, page_url) = 1)
    SELECT user_id, min(session_start) AS first_seen, max(session_end) AS last_seen, active_days,
           longest_streak_days, count(*) AS sessions, sum(num_events)::BIGINT AS events, purchases,
           sum(duration_seconds)::BIGINT AS total_session_seconds, top_page
    FROM sessions
    JOIN (SELECT user_id, sum(streak)::BIGINT AS active_days, max(streak) AS longest_streak_days
          FROM streaks GROUP BY 1) USING (user_id)
    JOIN (SELECT user_id, count(*) FILTER (event_type = 'purchase') AS purchases
          FROM tagged GROUP BY 1) USING (user_id)
    LEFT JOIN favourites USING (user_id)
    GROUP BY ALL
"""


def time_to_first_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each buyer's time and sessions to first purchase, and time to repeat purchase."""
    return users.compute_time_to_first_purchase(processed_events(spark, sf_dir))


FIRST_PURCHASE_SQL = f"""
    {sql.with_sessions()}, buyers AS (
        SELECT user_id, min(event_ts) AS first_purchase_ts, min(session_start) AS buying_start
        FROM tagged WHERE event_type = 'purchase' GROUP BY 1)
    SELECT user_id, first_purchase_ts,
           date_diff('second', min(event_ts), first_purchase_ts) AS seconds_to_purchase,
           count(DISTINCT session_start) FILTER (session_start <= buying_start)
               AS sessions_to_purchase,
           date_diff('second', first_purchase_ts, min(event_ts) FILTER (
               event_type = 'purchase' AND session_start > buying_start)) AS seconds_to_repeat
    FROM tagged JOIN buyers USING (user_id)
    GROUP BY 1, 2
"""


def automated_user_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag likely bots and shared accounts whose event rate or session length would skew metrics."""
    return users.compute_bot_signals(processed_events(spark, sf_dir))


BOT_SIGNALS_SQL = f"""
    {sql.with_sessions()}
    SELECT user_id, count(*) AS events, count(*) / sum(count(*)) OVER () AS event_share,
           max(in_span) AS peak_events_per_minute,
           max(date_diff('second', session_start, event_ts)) AS longest_session_seconds,
           peak_events_per_minute >= 30 OR longest_session_seconds > 14400 AS suspect
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_ts
                                   RANGE INTERVAL 59 SECOND PRECEDING) AS in_span
          FROM tagged)
    GROUP BY 1
"""


def linked_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group users connected by shared session IDs, to count households rather than accounts."""
    return users.find_linked_groups(processed_events(spark, sf_dir))


LINKED_GROUPS_SQL = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_id, session_id FROM processed_events WHERE session_id <> ''
    ), links AS (
        SELECT DISTINCT a.user_id AS member, b.user_id AS other
        FROM uses a JOIN uses b USING (session_id)
    ), reach AS (
        SELECT user_id, user_id AS member FROM processed_events
        UNION
        SELECT user_id, other FROM reach JOIN links USING (member))
    SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""
