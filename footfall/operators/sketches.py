"""Approximate aggregations using bounded-size sketches, and deterministic user sampling.

Distinct counts use theta sketches. They are exact up to their nominal size, are unaffected by row
order or duplicates, and support both intersection and union.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from footfall.functions.events import has_event_time
from footfall.functions.times import seconds_between
from footfall.functions.urls import category
from footfall.operators.audience import MONTH_DAYS, WEEK_DAYS
from footfall.operators.skew import repeat_rows, with_row_number
from footfall.operators.timelines import with_next_user_event
from footfall.schemas import DATE, build_schema
from footfall.workspace import materialize

# 2 ** 14 entries: at most 128 KiB per stored sketch, with a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14

DAILY_USER_SKETCH_SCHEMA = build_schema(dt=DATE, users=BinaryType())

_SAMPLE_BUCKETS = 1_000_000
_SAMPLE_SEED = "user sample"


def estimate_daily_counts(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user and page counts per day."""
    return _group_by_day(events).agg(
        count("*").alias("events"),
        theta_sketch_estimate(_theta_sketch_agg("user_id")).alias("approx_users"),
        theta_sketch_estimate(_theta_sketch_agg("page_url")).alias("approx_pages"),
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable theta sketch of user IDs per day."""
    return _group_by_day(events).agg(_theta_sketch_agg("user_id").alias("users"))


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct users, using windows over one row per day."""
    date_window = Window.orderBy(unix_date("dt"))
    windows = {
        "approx_weekly_users": date_window.rangeBetween(1 - WEEK_DAYS, 0),
        "approx_monthly_users": date_window.rangeBetween(1 - MONTH_DAYS, 0),
        "approx_total_users": date_window,
    }
    merged_sketch = theta_union_agg("users", SKETCH_LG_NOM_ENTRIES)
    return sketches.select(
        "dt",
        count("*").over(windows["approx_monthly_users"]).alias("days_in_month"),
        *[
            theta_sketch_estimate(merged_sketch.over(w)).alias(name)
            for name, w in windows.items()
        ],
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of product categories.

    Events are aggregated to one sketch per category first, so only the output rows are paired.
    """
    visits = events.select(category().alias("category"), "user_id").dropna()
    sketches = materialize(
        visits.groupBy("category").agg(_theta_sketch_agg("user_id").alias("users"))
    )
    categories = with_row_number(
        sketches.select("category"), "number", [], ["category"]
    )
    pairs = (
        repeat_rows(
            categories.toDF("category_b", "number_b"), "number_a", col("number_b") - 1
        )
        .join(categories.toDF("category_a", "number_a"), "number_a")
        .join(sketches.toDF("category_a", "users_a"), "category_a")
        .join(sketches.toDF("category_b", "users_b"), "category_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", SKETCH_LG_NOM_ENTRIES)
    )
    overlap = least(
        theta_sketch_estimate(theta_intersection("users_a", "users_b")), union_size
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        overlap.alias("approx_both"),
    )


def estimate_gap_percentiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate time-to-next-event percentiles by event type, to within ``1 / accuracy`` in rank."""
    gap = seconds_between("event_ts", "next.event_ts").alias("gap")
    gaps = with_next_user_event(events, "event_ts").select("event_type", gap).dropna()
    quantiles = percentile_approx("gap", [p / 100 for p in percentiles], accuracy)
    gap_stats = gaps.groupBy("event_type").agg(
        count("*").alias("gaps"), quantiles.alias("values")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return gap_stats.select(
        "event_type", "gaps", by_percentile.alias("percentile", "gap_seconds")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in_n: int = 500
) -> DataFrame:
    """Find values that occur in at least ``1 / one_in_n`` of each column's non-null rows.

    The first pass keeps ``2 * one_in_n`` counters per column, which rules out false negatives. The
    second pass counts only those candidates. Neither pass shuffles the raw values.
    """

    def find_candidates(name: str) -> DataFrame:
        frequent = (
            df.select(name)
            .dropna()
            .freqItems([name], 1 / (2 * one_in_n))
            .toDF("values")
        )
        return frequent.select(
            lit(name).alias("column_name"), explode("values").alias("value")
        )

    candidates = reduce(DataFrame.union, map(find_candidates, columns))
    candidates = broadcast(candidates.withColumn("heavy_value", col("value")))
    total = (
        F.sum("approx_rows").over(Window.partitionBy("column_name")).alias("total_rows")
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .join(candidates, ["column_name", "value"], "left")
        .groupBy("column_name", "heavy_value")
        .agg(count("*").alias("approx_rows"))
        .select("column_name", "heavy_value", total, "approx_rows")
        .filter(col("heavy_value").isNotNull())
        .filter(col("approx_rows") * one_in_n >= col("total_rows"))
    )


def sample_users(df: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return all rows for a fraction of users, sampled deterministically by ``user_id`` hash."""
    bucket = pmod(xxhash64(lit(_SAMPLE_SEED), "user_id"), lit(_SAMPLE_BUCKETS))
    return df.filter(bucket < fraction * _SAMPLE_BUCKETS)


def _group_by_day(events: DataFrame):
    return events.filter(has_event_time()).groupBy(to_date("event_ts").alias("dt"))


def _theta_sketch_agg(name: str) -> Column:
    # Hash values first: the sketch ignores empty strings, which should count as a distinct value.
    return theta_sketch_agg(
        when(col(name).isNotNull(), xxhash64(name)), SKETCH_LG_NOM_ENTRIES
    )
