"""Audience metrics: hourly traffic, rolling active users, cohort retention and weekly growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    zeroifnull,
)

from footfall.functions.events import has_event_time, is_event_type
from footfall.functions.measures import count_of
from footfall.functions.numbers import sum_if
from footfall.functions.times import (
    HOUR_SECONDS,
    WEEK_SECONDS,
    epoch_seconds,
    floor_time,
    week_start,
)
from footfall.operators.slots import build_session_slots

WEEK_DAYS = 7
MONTH_DAYS = 30


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Count events, users, new sessions and purchases per hour, plus events a week earlier."""
    slots = build_session_slots(
        events, events=count_of(), purchases=count_of("purchase")
    )
    hourly = slots.groupBy(
        floor_time("first_ts", HOUR_SECONDS).alias("hour_start")
    ).agg(
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("active_users"),
        count_if("opens").alias("sessions_started"),
        F.sum("purchases").alias("purchases"),
    )
    second = epoch_seconds("hour_start")
    same_hour_of_week = Window.partitionBy(pmod(second, lit(WEEK_SECONDS))).orderBy(
        second
    )
    week_before = F.sum("events").over(
        same_hour_of_week.rangeBetween(-WEEK_SECONDS, -WEEK_SECONDS)
    )
    return hourly.withColumn("events_week_before", zeroifnull(week_before))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each day with events.

    On any day, a user is counted only through their latest active day. This turns windowed distinct
    counts into sums, so users can be aggregated before exploding to one row per day.
    """
    active = events.filter(has_event_time()).select(
        "user_id", to_date("event_ts").alias("day")
    )
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_days = least(date_diff(next_day, "day"), lit(MONTH_DAYS))
    intervals = active.distinct().select("day", interval_days.alias("days"))
    age = col("age")
    return (
        intervals.groupBy("day", "days")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", age).alias("dt"))
        .agg(
            sum_if(age == 0, "count").alias("daily_active_users"),
            sum_if(age < WEEK_DAYS, "count").alias("weekly_active_users"),
            F.sum("count").alias("monthly_active_users"),
        )
        .filter(col("daily_active_users") > 0)
        .withColumn(
            "stickiness", col("daily_active_users") / col("monthly_active_users")
        )
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Count weekly active and buying users per cohort, defined by the user's first active week."""
    weeks = events.filter(has_event_time()).groupBy(
        "user_id", week_start("event_ts").alias("week")
    )
    weeks = weeks.agg(F.max(is_event_type("purchase")).alias("bought"))
    weeks = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_number = (
        (date_diff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_number")
    )
    cohort_counts = weeks.groupBy("cohort_week", week_number).agg(
        count("*").alias("active_users"), count_if("bought").alias("buying_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "week_number",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buying_users",
        (col("active_users") / cohort_size).alias("retention_rate"),
    )


def growth_accounting(stored_sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Count new, retained and returning users per week, and those churned since the prior week."""
    user_weeks = stored_sessions.select(
        "user_id", week_start("session_start").alias("week")
    )
    user_weeks = (
        user_weeks.union(events.select("user_id", week_start("event_ts")))
        .dropna()
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    gap_days = date_diff("week", lag("week").over(user_window))
    weekly = user_weeks.withColumn("away", gap_days).groupBy(
        col("week").alias("week_start")
    )
    weekly = weekly.agg(
        count("*").alias("active_users"),
        count_if(col("away").isNull()).alias("new_users"),
        count_if(col("away") == WEEK_DAYS).alias("retained_users"),
        count_if(col("away") > WEEK_DAYS).alias("returning_users"),
    )
    is_current_week = col("shift") == 0
    metrics = [sum_if(is_current_week, name).alias(name) for name in weekly.columns[1:]]
    churned = sum_if(~is_current_week, "active_users") - sum_if(
        is_current_week, "retained_users"
    )
    return (
        weekly.withColumn("shift", explode(lit([0, WEEK_DAYS])))
        .groupBy(date_add("week_start", "shift").alias("week_start"))
        .agg(*metrics, churned.alias("lost_users"))
        .filter(col("active_users") > 0)
    )
