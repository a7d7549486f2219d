"""Page metrics and navigation path queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import navigation, pages, paths
from footfall.queries import sql
from footfall.sources.inputs import processed_events

_WITH_VIEWS = f"""
    {sql.with_sessions()}, viewed AS (
        SELECT *, lag(page_url) OVER in_order AS previous_page,
               lead(page_url) OVER in_order AS next_page
        FROM tagged WHERE event_type = 'page_view' AND page_url IS NOT NULL
        WINDOW in_order AS ({sql.PARTITION_BY_SESSION} ORDER BY seq))"""


def entry_exit_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count entries, exits, bounces and converting entries for each page."""
    return pages.count_entries_and_exits(processed_events(spark, sf_dir))


ENTRIES_AND_EXITS_SQL = f"""
    {_WITH_VIEWS}
    SELECT page_url, count(*) AS views, count(*) FILTER (previous_page IS NULL) AS entries,
           count(*) FILTER (next_page IS NULL) AS exits,
           count(*) FILTER (num_events = 1) AS bounces,
           {sql.safe_divide("bounces", "entries")} AS bounce_rate,
           count(*) FILTER (previous_page IS NULL AND converted = 1) AS converting_entries
    FROM viewed JOIN sessions USING (user_id, session_start)
    GROUP BY 1
"""


def top_pages_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day."""
    return pages.get_top_pages_per_day(processed_events(spark, sf_dir))


TOP_PAGES_SQL = """
    SELECT dt,
           (row_number() OVER (PARTITION BY dt ORDER BY views DESC, page_url))::INT AS view_rank,
           page_url, views, visitors, views / sum(views) OVER (PARTITION BY dt) AS share
    FROM (SELECT event_ts::DATE AS dt, page_url, count(*) AS views,
                 count(DISTINCT user_id) AS visitors
          FROM processed_events
          WHERE event_type = 'page_view' AND event_ts IS NOT NULL AND page_url IS NOT NULL
          GROUP BY 1, 2)
    QUALIFY view_rank <= 10
"""


def page_dwell_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute dwell time per page, measured up to the next page view in the session."""
    return pages.compute_dwell_times(processed_events(spark, sf_dir))


DWELL_TIMES_SQL = f"""
    {sql.with_sessions()}
    SELECT page_url, count(*) AS views, count(dwell) AS timed_views,
           avg(dwell) AS avg_dwell_seconds, quantile_disc(dwell, 0.5) AS median_dwell_seconds
    FROM (SELECT page_url,
                 date_diff('second', event_ts, lead(event_ts) OVER ({sql.PARTITION_BY_SESSION} ORDER BY seq))
                     AS dwell
          FROM tagged WHERE event_type = 'page_view')
    WHERE page_url IS NOT NULL
    GROUP BY 1
"""


def page_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return pages.count_transitions(processed_events(spark, sf_dir))


TRANSITIONS_SQL = f"""
    {_WITH_VIEWS}
    SELECT page_url AS from_page, next_page AS to_page, count(*) AS moves,
           count(DISTINCT (user_id, session_start)) AS sessions,
           count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS probability
    FROM viewed WHERE next_page IS NOT NULL
    GROUP BY page_url, next_page
"""


def top_paths_to_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most common paths through site sections that end in a purchase."""
    return paths.get_top_paths_to_purchase(processed_events(spark, sf_dir))


TOP_PATHS_SQL = f"""
    {sql.with_sessions()}, steps AS (
        SELECT user_id, session_start, seq, {sql.SECTION} AS section
        FROM tagged JOIN sessions USING (user_id, session_start)
        WHERE event_type = 'page_view' AND seq < first_purchase
        QUALIFY section IS DISTINCT FROM lag(section) OVER ({sql.PARTITION_BY_SESSION} ORDER BY seq)
    ), routes AS (
        SELECT coalesce(string_agg(section, '>' ORDER BY seq), '') AS path
        FROM sessions LEFT JOIN steps USING (user_id, session_start)
        WHERE converted = 1 GROUP BY user_id, session_start)
    SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank, path,
           count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
    FROM routes GROUP BY path QUALIFY path_rank <= 50
"""


def frequent_section_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine sequential patterns of site sections with a minimum support of 1% of sessions."""
    return paths.mine_frequent_sequences(processed_events(spark, sf_dir))


FREQUENT_SEQUENCES_SQL = f"""
    {sql.with_sessions()}, steps AS (
        SELECT user_id, session_start, seq, {sql.SECTION} AS section
        FROM tagged WHERE event_type = 'page_view'
    ), matches AS (
        SELECT user_id, session_start, section AS pattern, 1 AS pattern_length, min(seq) AS reached
        FROM steps GROUP BY 1, 2, 3
        UNION ALL
        SELECT user_id, session_start, pattern || '>' || section, pattern_length + 1, min(seq)
        FROM matches JOIN steps USING (user_id, session_start)
        WHERE seq > reached AND pattern_length < 4 GROUP BY 1, 2, 3, 4)
    SELECT pattern, pattern_length, count(*) AS sessions,
           count(*) / (SELECT count(*) FROM sessions) AS support
    FROM matches WHERE pattern_length > 1
    GROUP BY 1, 2 HAVING count(*) * 100 >= (SELECT count(*) FROM sessions)
"""


def page_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.compute_page_rank(processed_events(spark, sf_dir))


def click_depth_from_home(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the home page over observed transitions."""
    return navigation.compute_click_depth(processed_events(spark, sf_dir))


CLICK_DEPTH_SQL = f"""
    {_WITH_VIEWS}, links AS (
        SELECT DISTINCT page_url AS from_page, next_page FROM viewed WHERE next_page IS NOT NULL
    ), reached(page_url, depth, via_page) USING KEY (page_url) AS (
        SELECT '/home', 0, NULL::VARCHAR
        UNION ALL
        SELECT next_page, min(depth) + 1, min(from_page)
        FROM reached JOIN links ON from_page = page_url
        WHERE next_page NOT IN (SELECT page_url FROM recurring.reached)
        GROUP BY next_page)
    FROM (SELECT DISTINCT page_url FROM viewed) LEFT JOIN reached USING (page_url)
"""


def page_purchase_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page eventually makes a purchase."""
    return navigation.compute_purchase_probabilities(processed_events(spark, sf_dir))


def section_removal_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the drop in purchase probability when each site section is removed."""
    return navigation.compute_removal_effects(processed_events(spark, sf_dir))
