"""Data lifecycle queries: event retention and user erasure requests."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, to_date

from footfall import schemas
from footfall.functions.times import is_in_dates
from footfall.operators.daily import daily_metrics
from footfall.operators.sessions import session_facts, stable_session_key
from footfall.plans.erasure import StoredZones, apply_erasure_requests
from footfall.plans.gold import run_analytics, write_gold
from footfall.plans.loading import parquet_fact_tables
from footfall.plans.retention import expire_events
from footfall.queries import sql
from footfall.queries.ingestion import create_silver_table
from footfall.sources import inputs
from footfall.sources.lake import ParquetTable, gold_tables
from footfall.workspace import Scratch


def silver_retention_job(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2025, 2, 22)
) -> DataFrame:
    """Expire old sessions from silver, refresh gold and return daily counts for both."""
    events = inputs.processed_events(spark, sf_dir)
    gold_path = Scratch(spark).path("gold")
    silver = create_silver_table(spark, sf_dir)
    gold = gold_tables(spark, gold_path)
    write_gold(events, gold)
    expire_events(silver, cutoff)
    run_analytics(spark, silver.path, gold_path)

    counts_before = events.groupBy(to_date("event_ts").alias("dt")).count().dropna()
    counts_after = silver.read().groupBy("dt").agg(count("*").alias("kept_events"))
    session_counts = (
        gold.sessions.read().groupBy("dt").agg(count("*"), F.sum("num_events"))
    )
    return (
        counts_before.join(counts_after, "dt", "left")
        .join(
            gold.daily_metrics.read().select("dt", "daily_active_users"), "dt", "left"
        )
        .join(session_counts.toDF("dt", "session_rows", "session_events"), "dt", "left")
        .fillna(0)
        .withColumn("count", col("count") - col("kept_events"))
        .withColumnRenamed("count", "expired_events")
    )


RETAINED_DAYS_SQL = f"""
    {sql.with_sessions()}
    SELECT days.*, coalesce(started, 0) AS session_rows,
           coalesce(events, 0)::BIGINT AS session_events
    FROM (SELECT event_ts::DATE AS dt,
                 count(*) FILTER (session_end < '2025-02-22') AS expired_events,
                 count(*) FILTER (session_end >= '2025-02-22') AS kept_events,
                 count(DISTINCT user_id) AS daily_active_users
          FROM tagged JOIN sessions USING (user_id, session_start) GROUP BY 1) days
    LEFT JOIN (SELECT dt, count(*) AS started, sum(num_events) AS events FROM sessions GROUP BY 1)
         USING (dt)
"""


def user_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply erasure requests to every zone and return daily row counts before and after."""
    scratch = Scratch(spark)
    zones = _create_stored_zones(spark, sf_dir, scratch)
    counts_before = scratch.keep(_count_rows_by_day(zones, "rows_before"))
    apply_erasure_requests(inputs.erasure_requests(spark, sf_dir), zones)
    metric_cols = ["daily_active_users", "total_sessions"]
    daily = zones.gold.daily_metrics.read().select(
        lit("daily").alias("zone"), "dt", *metric_cols
    )
    return (
        counts_before.unionByName(
            _count_rows_by_day(zones, "rows_after"), allowMissingColumns=True
        )
        .unionByName(daily, allowMissingColumns=True)
        .groupBy("zone", "dt")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("rows_before", "rows_after", *metric_cols)
            ]
        )
        .fillna(0, "rows_after")
    )


def _create_stored_zones(
    spark: SparkSession, sf_dir: str, scratch: Scratch
) -> StoredZones:
    """Populate every zone from the input tables.

    Gold is recomputed for the days present in silver and uses the stored history for other days.
    """
    bronze_tables = []
    for df in (inputs.landing_lines(spark, sf_dir), inputs.raw_events(spark, sf_dir)):
        path = scratch.path(f"landed_{len(bronze_tables)}")
        generated = {"dt": "date(landed_at)"}
        bronze_tables.append(
            ParquetTable(spark, path, df.schema, ("dt",), generated=generated)
        )
        bronze_tables[-1].replace(df)
    gold = gold_tables(spark, scratch.path("gold"))
    facts = parquet_fact_tables(spark, scratch.path("warehouse"))

    sessions = scratch.keep(session_facts(inputs.processed_events(spark, sf_dir)))
    daily, metrics = scratch.keep_measured(
        daily_metrics(sessions), days=collect_set("dt")
    )
    sessions = sessions.withColumn("derived_session_key", stable_session_key())
    recomputed = sessions.select(*schemas.KEYED_SESSION_SCHEMA.names), daily
    history = inputs.stored_sessions(spark, sf_dir), inputs.stored_daily_metrics(
        spark, sf_dir
    )
    is_day_without_events = ~is_in_dates("dt", metrics["days"]).eqNullSafe(True)
    for recomputed_df, history_df, gold_table, fact_table in zip(
        recomputed, history, gold, facts
    ):
        gold_table.replace(
            history_df.filter(is_day_without_events).unionByName(recomputed_df)
        )
        fact_table.replace(gold_table.read())
    return StoredZones(
        *bronze_tables, create_silver_table(spark, sf_dir, hourly=False), gold, facts
    )


def _count_rows_by_day(zones: StoredZones, count_col: str) -> DataFrame:
    dates_by_zone = {
        "lines": zones.lines.read().select(to_date("landed_at")),
        "raw": zones.deliveries.read().select(to_date("landed_at")),
        "silver": zones.silver.read().select("dt"),
        "sessions": zones.gold.sessions.read().select("dt"),
        "daily": zones.gold.daily_metrics.read().select("dt"),
    }
    dfs = [
        df.toDF("dt").withColumn("zone", lit(zone))
        for zone, df in dates_by_zone.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("zone", "dt")
        .agg(count("*").alias(count_col))
    )


_ERASURE_USER_IDS = "(SELECT user_id FROM erasure_requests WHERE user_id <> '')"
_REMAINING_EVENTS = f"(FROM processed_events WHERE user_id NOT IN {_ERASURE_USER_IDS})"
_IS_DAY_WITHOUT_EVENTS = (
    "NOT coalesce(dt IN (SELECT event_ts::DATE FROM processed_events), false)"
)

ERASURE_AUDIT_SQL = rf"""
    {sql.with_sessions()}, held(zone, dt, erased, users, started) AS (
        SELECT 'lines', landed_at::DATE,
               CASE WHEN {sql.IS_JSON_OBJECT} THEN line ->> '$.user_id' END IN {_ERASURE_USER_IDS} OR list_has_any(
                   [try(part ->> '$') FOR part IN regexp_extract_all(line, '"(?:[^"\\]|\\.)*"')],
                   (SELECT list(user_id) FROM {_ERASURE_USER_IDS})), NULL, NULL
        FROM landing_lines
        UNION ALL SELECT 'raw', landed_at::DATE, user_id IN {_ERASURE_USER_IDS}, NULL, NULL FROM raw_events
        UNION ALL SELECT 'silver', event_ts::DATE, user_id IN {_ERASURE_USER_IDS}, NULL, NULL
                  FROM processed_events
        UNION ALL SELECT 'sessions', dt, user_id IN {_ERASURE_USER_IDS}, NULL, NULL FROM sessions
        UNION ALL SELECT 'sessions', dt, user_id IN {_ERASURE_USER_IDS}, NULL, NULL
                  FROM stored_sessions WHERE {_IS_DAY_WITHOUT_EVENTS}
        UNION ALL SELECT 'daily', dt, false, daily_active_users, total_sessions
                  FROM stored_daily_metrics WHERE {_IS_DAY_WITHOUT_EVENTS}
        UNION ALL SELECT 'daily', dt, daily_active_users IS NULL, daily_active_users, total_sessions
                  FROM (SELECT DISTINCT event_ts::DATE AS dt FROM tagged)
                  LEFT JOIN ({sql.with_sessions(_REMAINING_EVENTS)} {sql.DAILY_METRICS}) USING (dt))
    SELECT zone, dt, count(*) AS rows_before, count(*) FILTER (erased IS NOT true) AS rows_after,
           sum(users)::BIGINT AS daily_active_users, sum(started)::BIGINT AS total_sessions
    FROM held GROUP BY 1, 2
"""
