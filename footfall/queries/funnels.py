"""Funnel reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import funnels
from footfall.queries import sql
from footfall.sources.inputs import processed_events


def funnel_drop_off(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute stage-over-stage drop-off for the daily funnel."""
    return funnels.drop_off(processed_events(spark, sf_dir))


DROP_OFF_SQL = f"""
    {sql.with_sessions()}, counts AS (
        SELECT dt, stage_no, stage, count(*) FILTER (list_contains(stages, stage)) AS reached
        FROM sessions, (VALUES (1, 'page_view'), (2, 'click'), (3, 'add_to_cart'), (4, 'purchase'))
                           AS funnel(stage_no, stage)
        GROUP BY 1, 2, 3)
    SELECT dt, stage_no, stage, reached AS sessions,
           lag(reached) OVER by_day - reached AS dropped_sessions,
           CASE WHEN stage_no > 1 THEN {sql.safe_divide("reached", "lag(reached) OVER by_day")} END
               AS step_rate,
           {sql.safe_divide("reached", "first_value(reached) OVER by_day")} AS overall_rate
    FROM counts WINDOW by_day AS (PARTITION BY dt ORDER BY stage_no)
"""


def session_stage_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions by the exact set of stages reached, to show which stages are skipped."""
    return funnels.stage_mix(processed_events(spark, sf_dir))


STAGE_MIX_SQL = f"""
    {sql.with_sessions()}
    SELECT dt, list_contains(stages, 'page_view') AS has_page_view,
           list_contains(stages, 'click') AS has_click,
           list_contains(stages, 'add_to_cart') AS has_add_to_cart,
           list_contains(stages, 'purchase') AS has_purchase, count(*) AS sessions,
           count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
    FROM sessions GROUP BY 1, 2, 3, 4, 5
"""


def _build_funnel_step_ctes(keys: str) -> str:
    """Build CTEs ``step_1`` to ``step_4``, giving the time each group reached that step."""
    ctes = [f"step_0 AS (SELECT DISTINCT {keys}, 0 AS seq FROM tagged)"]
    for step, stage in enumerate(
        ("page_view", "click", "add_to_cart", "purchase"), start=1
    ):
        ctes.append(f"""step_{step} AS (
            SELECT {keys}, min(tagged.seq) AS seq, min(event_ts) AS at_{step}
            FROM tagged JOIN step_{step - 1} done USING ({keys})
            WHERE event_type = '{stage}' AND tagged.seq > done.seq GROUP BY {keys})""")
    joins = " ".join(f"LEFT JOIN step_{step} USING ({keys})" for step in range(1, 5))
    ctes.append(f"steps AS (SELECT {keys}, at_1, at_2, at_3, at_4 FROM step_0 {joins})")
    return ", ".join(ctes)


def ordered_session_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily funnel, requiring stages to occur in order within a session."""
    return funnels.ordered_by_session(processed_events(spark, sf_dir))


ORDERED_SESSION_FUNNEL_SQL = f"""
    {sql.with_sessions()}, {_build_funnel_step_ctes("user_id, session_start")}
    SELECT session_start::DATE AS dt, count(*) AS total_sessions, count(at_1) AS reached_page_view,
           count(at_2) AS reached_click, count(at_3) AS reached_add_to_cart,
           count(at_4) AS reached_purchase,
           avg(date_diff('second', at_1, at_4)) AS avg_seconds_to_purchase
    FROM steps GROUP BY 1
"""


def user_funnel_seven_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ordered cross-session funnel within seven days of each user's first page view."""
    return funnels.ordered_by_user(processed_events(spark, sf_dir))


ORDERED_USER_FUNNEL_SQL = f"""
    {sql.with_sessions()}, {_build_funnel_step_ctes("user_id")}
    SELECT at_1::DATE AS cohort_dt, count(*) AS entered_users,
           count(*) FILTER (at_2 <= deadline) AS click_users,
           count(*) FILTER (at_3 <= deadline) AS cart_users,
           count(*) FILTER (at_4 <= deadline) AS purchase_users,
           avg(date_diff('second', at_1, at_4)) FILTER (at_4 <= deadline) AS avg_seconds_to_purchase
    FROM (SELECT *, at_1 + INTERVAL 7 DAY AS deadline FROM steps WHERE at_1 IS NOT NULL)
    GROUP BY 1
"""


def orphan_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find purchases that are missing a prior page view or add-to-cart in their session.

    These can make a later funnel stage larger than an earlier one.
    """
    return funnels.orphan_purchases(processed_events(spark, sf_dir))


ORPHAN_PURCHASES_SQL = f"""
    {sql.with_sessions()}
    SELECT event_id, user_id, event_ts, session_start,
           bool_or(event_type = 'page_view') OVER so_far AS had_page_view,
           bool_or(event_type = 'add_to_cart') OVER so_far AS had_add_to_cart
    FROM tagged
    WINDOW so_far AS ({sql.PARTITION_BY_SESSION} ORDER BY seq)
    QUALIFY event_type = 'purchase' AND NOT (had_page_view AND had_add_to_cart)
"""
