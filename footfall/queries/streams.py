"""Streaming queries that replay a full stored table in batches, resuming the job after each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.sessions import SESSION_INPUT_COLUMNS
from footfall.queries import sql
from footfall.schemas import SESSION_SCHEMA
from footfall.sources import inputs, landing
from footfall.sources.lake import incremental_gold_tables, silver_table
from footfall.streaming import carts, clicks, counters, ingest, sessions
from footfall.streaming.replay import StreamingJob, await_all, in_instalments, replay
from footfall.streaming.session_log import SessionLog
from footfall.workspace import Scratch


def _replay_events(
    spark: SparkSession, sf_dir: str, job: StreamingJob, *tables
) -> None:
    events = inputs.processed_events(spark, sf_dir).select(
        "event_id", *SESSION_INPUT_COLUMNS
    )
    replay(in_instalments(events, "event_ts"), job, *tables)


def _replay_deliveries(
    spark: SparkSession, sf_dir: str, job: StreamingJob, *tables
) -> None:
    replay(in_instalments(inputs.raw_events(spark, sf_dir), "landed_at"), job, *tables)


def stream_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean landed files as they arrive, appending each event to silver exactly once."""
    scratch_path = Scratch(spark).path
    silver = silver_table(spark, scratch_path("silver"))
    for lines in in_instalments(inputs.landing_lines(spark, sf_dir), "landed_at"):
        landing.land_lines(lines, scratch_path("bronze"))
        bronze_stream = landing.stream_landed(spark, scratch_path("bronze"))
        await_all(
            ingest.start_cleaning_stream(
                bronze_stream, silver, scratch_path("checkpoint")
            )
        )
    return silver.read()


def stream_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the session table from a stream of cleaned events."""
    table = SessionLog(spark, Scratch(spark).path("sessions"))
    _replay_events(spark, sf_dir, sessions.start_sessions, table)
    return table.read().select(*SESSION_SCHEMA.names)


DATED_SESSIONS_SQL = f"""
    {sql.with_sessions()} SELECT {sql.SESSION_COLUMNS}, duration_seconds, dt FROM sessions
"""


def stream_finished_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each session once when it closes, and flush any open sessions at the end."""
    feed = sessions.FinishedSessions(spark, Scratch(spark).path("feed"))
    _replay_events(spark, sf_dir, feed.start)
    feed.flush()
    return feed.finished.read().drop("batch")


FINISHED_SESSIONS_SQL = f"""
    {sql.with_sessions()}
    SELECT user_id, session_start, session_end, num_events, converted FROM sessions
"""


def stream_raw_to_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate raw deliveries, quarantine late ones, deduplicate and sessionize in one stream."""
    scratch_path = Scratch(spark).path
    log = sessions.delivered_event_log(spark, scratch_path("log"))
    table = SessionLog(spark, scratch_path("gold"))
    quarantine = sessions.quarantine_table(spark, scratch_path("set_aside"))
    _replay_deliveries(
        spark, sf_dir, sessions.start_delivery_sessions, log, table, quarantine
    )
    return table.read().select(*SESSION_SCHEMA.names).drop("duration_seconds", "dt")


_ON_TIME_EVENTS = f"(FROM raw_events WHERE abs(date_diff('second', {sql.EVENT_TIME}, landed_at)) <= 3600)"

ON_TIME_SESSIONS_SQL = f"""
    {sql.with_sessions(sql.select_clean_events(_ON_TIME_EVENTS))} SELECT {sql.SESSION_COLUMNS} FROM sessions
"""


def stream_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update daily user, session and funnel metrics from the event stream."""
    scratch_path = Scratch(spark).path
    daily_table = incremental_gold_tables(spark, scratch_path("gold")).daily_metrics
    job = partial(sessions.start_sessions, daily=daily_table)
    _replay_events(spark, sf_dir, job, SessionLog(spark, scratch_path("sessions")))
    return daily_table.read()


DATED_DAILY_METRICS_SQL = f"{sql.with_sessions()} {sql.DAILY_METRICS}"


def stream_traffic_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by type in one-hour windows that slide every 15 minutes."""
    table = counters.traffic_table(spark, Scratch(spark).path("traffic"))
    _replay_events(spark, sf_dir, counters.start_traffic_windows, table)
    return table.read()


TRAFFIC_WINDOWS_SQL = """
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
    FROM processed_events, (VALUES (0), (15), (30), (45)) AS offsets(back)
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 3
"""


def stream_abandoned_cart_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert when a user's add-to-cart has no follow-up add or purchase within 30 minutes."""
    alerts = carts.CartAlerts(spark, Scratch(spark).path("carts"))
    _replay_events(spark, sf_dir, alerts.start)
    alerts.flush()
    return alerts.standing()


CART_ALERTS_SQL = """
    SELECT event_id, user_id, page_url, event_ts + INTERVAL 1800 SECOND AS alert_ts
    FROM processed_events
    WHERE event_ts IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')
    QUALIFY event_type = 'add_to_cart' AND coalesce(
        lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) > alert_ts, true)
"""


def stream_click_to_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each streamed purchase to the user's last click within the lookback window."""
    scratch_path = Scratch(spark).path
    log = clicks.click_log(spark, scratch_path("log"))
    table = clicks.attributed_purchase_table(spark, scratch_path("purchases"))
    _replay_events(spark, sf_dir, clicks.start_click_attribution, log, table)
    return table.read()


ATTRIBUTED_PURCHASES_SQL = """
    SELECT bought.event_id AS purchase_id, bought.user_id, bought.event_ts AS purchase_ts,
           count(click.event_id) AS recent_clicks,
           last(click.event_id ORDER BY click.event_ts, click.event_id) AS last_click_id,
           last(click.page_url ORDER BY click.event_ts, click.event_id) AS last_click_page
    FROM processed_events bought
    LEFT JOIN processed_events click
           ON click.event_type = 'click' AND click.user_id = bought.user_id
          AND click.event_ts BETWEEN bought.event_ts - INTERVAL 1800 SECOND AND bought.event_ts
    WHERE bought.event_type = 'purchase' AND bought.event_ts IS NOT NULL
    GROUP BY 1, 2, 3
"""


def stream_user_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of each user's running totals and latest event."""
    table = counters.user_state_table(spark, Scratch(spark).path("users"))
    _replay_events(spark, sf_dir, counters.start_user_state, table)
    return table.read()


USER_STATE_SQL = """
    SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS events,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           last(event_type ORDER BY event_ts, event_id) AS last_event_type,
           last(page_url ORDER BY event_ts, event_id) AS last_page
    FROM processed_events WHERE event_ts IS NOT NULL
    GROUP BY 1
"""


def stream_ingest_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the hourly rate of invalid deliveries and alert when it exceeds the threshold."""
    table = ingest.hourly_quality_table(spark, Scratch(spark).path("quality"))
    _replay_deliveries(spark, sf_dir, ingest.start_quality_watch, table)
    return table.read()


HOURLY_QUALITY_SQL = f"""
    SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS landed_rows,
           count(*) FILTER (NOT ({sql.IS_VALID})) AS invalid_rows,
           invalid_rows / landed_rows AS invalid_rate,
           landed_rows >= 20 AND invalid_rows * 10 > landed_rows AS alert
    FROM raw_events GROUP BY 1
"""
