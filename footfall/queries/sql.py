"""Shared fragments for the plain SQL versions of the queries."""

IS_VALID = """
    event_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND coalesce(event_type IN ('page_view', 'click', 'add_to_cart', 'purchase'), false)"""

EVENT_TIME = r"""
    CASE WHEN strftime(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
              = "timestamp" AND "timestamp" NOT LIKE '0000%'
         THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END"""

EVENT_COLUMNS = 'event_id, user_id, session_id, event_type, page_url, "timestamp"'

DEDUP_ORDER = """
    event_ts NULLS FIRST, user_id, session_id NULLS FIRST, event_type, page_url NULLS FIRST,
    "timestamp\""""

PARTITION_COLUMNS = """event_ts::DATE AS dt, strftime(event_ts, '%H') AS "hour\""""

SECTION = "coalesce(nullif(regexp_extract(page_url, '^/([a-z]+)', 1), ''), 'other')"

PRODUCT = "nullif(regexp_extract(page_url, '^/product/([0-9]+)', 1), '')"

SESSION_COLUMNS = (
    "user_id, session_start, session_end, num_events, pages_viewed, converted"
)

PARTITION_BY_SESSION = "PARTITION BY user_id, session_start"

IS_JSON_OBJECT = (
    "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
)

LANDED_EVENTS = f"""(
    SELECT record ->> '$.event_id' AS event_id, record ->> '$.user_id' AS user_id,
           record ->> '$.session_id' AS session_id, record ->> '$.event_type' AS event_type,
           record ->> '$.page_url' AS page_url, record ->> '$.timestamp' AS "timestamp",
           CASE WHEN record IS NULL THEN line END AS corrupt_line, landed_at
    FROM (SELECT *, CASE WHEN {IS_JSON_OBJECT} THEN line END AS record FROM landing_lines)
    WHERE regexp_matches(line, '\\S'))"""


def select_valid_deliveries(deliveries: str) -> str:
    """Build a subquery that selects valid deliveries and parses their event timestamps."""
    return f"(SELECT {EVENT_COLUMNS}, {EVENT_TIME} AS event_ts FROM {deliveries} WHERE {IS_VALID})"


def deduplicate(events: str) -> str:
    """Build a subquery that keeps the first row per event ID, ordered by ``DEDUP_ORDER``."""
    return f"""(
        SELECT * FROM {events}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DEDUP_ORDER}) = 1)"""


def select_clean_events(deliveries: str) -> str:
    """Build a subquery that validates and deduplicates the deliveries."""
    return deduplicate(select_valid_deliveries(deliveries))


MERGED_EVENTS = deduplicate(
    f"(SELECT {EVENT_COLUMNS}, event_ts FROM processed_events UNION ALL FROM {select_valid_deliveries('raw_events')})"
)


def with_sessions(events: str = "processed_events", gap_seconds: int = 1800) -> str:
    """Build a WITH clause defining the ``sessions`` and ``tagged`` (sessionized events) CTEs.

    ``seq`` numbers each user's events in event-time order. Null timestamps are excluded.
    """
    return f"""
    WITH RECURSIVE ordered AS (
        SELECT {EVENT_COLUMNS}, event_ts, row_number() OVER by_user AS seq,
               date_diff('second', lag(event_ts) OVER by_user, event_ts) AS pause
        FROM {events}
        WHERE event_ts IS NOT NULL
        WINDOW by_user AS (PARTITION BY user_id ORDER BY event_ts, event_id)
    ), tagged AS (
        SELECT *, max(CASE WHEN pause IS NULL OR pause > {gap_seconds} THEN event_ts END)
                      OVER (PARTITION BY user_id ORDER BY seq) AS session_start
        FROM ordered
    ), sessions AS (
        SELECT user_id, session_start, max(event_ts) AS session_end, count(*) AS num_events,
               count(DISTINCT page_url) AS pages_viewed,
               bool_or(event_type = 'purchase')::INT AS converted,
               date_diff('second', session_start, max(event_ts)) AS duration_seconds,
               session_start::DATE AS dt, list(DISTINCT event_type) AS stages,
               min(seq) FILTER (event_type = 'purchase') AS first_purchase,
               max(seq) FILTER (event_type = 'purchase') AS last_purchase
        FROM tagged
        GROUP BY user_id, session_start
    )"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that yields 0.0 when the denominator is zero or null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0.0)"


DAILY_METRICS = f"""
    SELECT *, {safe_divide("sessions_with_purchase", "sessions_with_page_view")}
                  AS purchase_conversion_rate
    FROM (SELECT event_ts::DATE AS dt, count(DISTINCT user_id) AS daily_active_users
          FROM tagged GROUP BY 1)
    LEFT JOIN (
        SELECT dt, count(*) AS total_sessions,
               avg(duration_seconds) AS avg_session_duration_seconds,
               avg(pages_viewed) AS avg_pages_per_session,
               sum(converted)::BIGINT AS converting_sessions,
               count(*) FILTER (list_contains(stages, 'page_view')) AS sessions_with_page_view,
               count(*) FILTER (list_contains(stages, 'click')) AS sessions_with_click,
               count(*) FILTER (list_contains(stages, 'add_to_cart')) AS sessions_with_add_to_cart,
               count(*) FILTER (list_contains(stages, 'purchase')) AS sessions_with_purchase
        FROM sessions GROUP BY dt) USING (dt)"""


def select_keyed_events(events: str) -> str:
    """Build a subquery that adds session numbers and keys, keeping events with null timestamps."""
    return f"""(
    SELECT *, user_id || '_' || session_num AS derived_session_key
    FROM (SELECT *, (sum(is_new_session) OVER (PARTITION BY user_id ORDER BY seq))::BIGINT
                        AS session_num
          FROM (SELECT *, date_diff('second', prev_event_ts, event_ts) / 60 AS minutes_since_prev,
                       coalesce(minutes_since_prev > 30, true)::INT AS is_new_session
                FROM (SELECT *, lag(event_ts) OVER by_user AS prev_event_ts,
                             row_number() OVER by_user AS seq
                      FROM {events}
                      WINDOW by_user AS (PARTITION BY user_id
                                         ORDER BY event_ts NULLS FIRST, event_id)))))"""


KEYED_EVENTS = select_keyed_events("processed_events")
