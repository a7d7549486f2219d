"""Approximate and sampled queries, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.operators.sessions import session_facts
from footfall.schemas import SESSION_SCHEMA
from footfall.sources.inputs import processed_events, raw_events
from footfall.sources.lake import ParquetTable
from footfall.workspace import Scratch


def approx_daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate active users and distinct pages per day."""
    return sketches.estimate_daily_counts(processed_events(spark, sf_dir))


def approx_rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate weekly, monthly and all-time reach."""
    table = ParquetTable(
        spark, Scratch(spark).path("user_sketches"), sketches.DAILY_USER_SKETCH_SCHEMA
    )
    table.replace(sketches.build_daily_user_sketches(processed_events(spark, sf_dir)))
    return sketches.estimate_rolling_reach(table.read())


def approx_gap_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the time to the next event, by event type."""
    gaps = sketches.estimate_gap_percentiles(processed_events(spark, sf_dir))
    return gaps.select("event_type", "percentile", "gaps", "gap_seconds")


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the users, pages and event IDs that account for at least 0.2% of raw events."""
    return sketches.find_heavy_hitters(
        raw_events(spark, sf_dir), ["user_id", "page_url", "event_id"]
    )


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of product categories."""
    return sketches.estimate_audience_overlap(processed_events(spark, sf_dir))


def sampled_user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all sessions for a deterministic 10% sample of users, for quick exploration."""
    sessions = session_facts(sketches.sample_users(processed_events(spark, sf_dir)))
    return sessions.select(*SESSION_SCHEMA.names).drop("duration_seconds", "dt")
