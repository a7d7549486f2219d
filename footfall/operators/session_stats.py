"""Session statistics: duration, concurrency and sensitivity to the session definition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    min_by,
    sequence,
    stack,
    struct,
    to_date,
    trunc,
    try_divide,
)

from footfall.functions.measures import Measure, any_of, count_of
from footfall.functions.numbers import sum_if
from footfall.functions.times import (
    HOUR_SECONDS,
    floor_time,
    add_seconds,
    seconds_between,
    week_start,
)
from footfall.operators.percentiles import build_histogram, percentile
from footfall.operators.skew import so_far
from footfall.operators.slots import (
    build_session_slots,
    aggregate_session_totals,
    user_slot_window,
    session_start_time,
)
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY


def compute_gap_sensitivity(
    events: DataFrame, gap_minutes: Sequence[int] = (5, 15, 30, 60, 720)
) -> DataFrame:
    """Compute session metrics for several inactivity gaps in a single pass over the events."""
    gap_seconds = [minutes * 60 for minutes in gap_minutes]
    slots = build_session_slots(
        events, min(gap_seconds), events=count_of(), bought=any_of("purchase")
    )
    starts = array(
        *[
            session_start_time(user_slot_window(), "first_ts", gap)
            for gap in gap_seconds
        ]
    )
    gap_array = lit(list(gap_minutes))
    sessions = (
        slots.withColumn("starts", map_from_arrays(gap_array, starts))
        .select("*", explode("starts").alias("gap_minutes", "start"))
        .groupBy("user_id", "gap_minutes", "start")
        .agg(
            F.sum("events").alias("events"),
            F.max("bought").alias("bought"),
            F.max("last_ts").alias("end"),
        )
    )
    counts = {
        "sessions": F.count("*"),
        "single_event_sessions": count_if(col("events") == 1),
        "converting_sessions": count_if("bought"),
    }
    metrics = sessions.groupBy("gap_minutes").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max("events").alias("max_events"),
        avg(seconds_between("start", "end")).alias("avg_duration_seconds"),
    )
    all_gaps = events.sparkSession.tvf.explode(gap_array).toDF("gap_minutes")
    return all_gaps.join(metrics, "gap_minutes", "left").fillna(0, list(counts))


def compare_source_sessions(events: DataFrame) -> DataFrame:
    """Compare derived sessions with the source's ``session_id`` values, per session start date."""
    source_id = col("session_id")
    min_id = col("lowest_tag")
    max_id = col("highest_tag")

    def get_source_ids(users: Timelines) -> DataFrame:
        sessionized = users.with_session(
            lowest_tag=Measure(F.min, source_id), highest_tag=Measure(F.max, source_id)
        )
        return sessionized.select(*SESSION_KEY, source_id, min_id, max_id).distinct()

    # Count each session once, under its lowest source id; "uses" counts it under every id it has.
    is_min_id = source_id.eqNullSafe(min_id)
    daily_ids = apply_per_user(events, get_source_ids).groupBy(
        source_id, to_date("session_start").alias("dt")
    )
    daily_ids = daily_ids.agg(
        F.count("*").alias("uses"),
        count_if(is_min_id).alias("sessions"),
        count_if(is_min_id & (min_id < max_id)).alias("with_more_tags"),
        count_if(is_min_id & (min_id == max_id)).alias("with_this_tag_only"),
    )
    is_shared = F.sum("uses").over(Window.partitionBy(source_id)) > 1
    by_day = daily_ids.withColumn("shared", is_shared).groupBy("dt")
    return by_day.agg(
        F.sum("sessions").alias("sessions"),
        sum_if(source_id.isNull(), "sessions").alias("untagged_sessions"),
        F.sum("with_more_tags").alias("multi_tag_sessions"),
        sum_if(col("shared"), "with_this_tag_only").alias("shared_tag_sessions"),
        sum_if(~col("shared"), "with_this_tag_only").alias("matching_sessions"),
    )


def rollup_by_period(sessions: DataFrame) -> DataFrame:
    """Aggregate a stored session table by day, week, month and overall."""
    user_days = (
        sessions.filter(col("dt").isNotNull())
        .distinct()
        .groupBy("dt", "user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count("duration_seconds").alias("timed"),
            F.sum("duration_seconds").alias("seconds"),
            F.sum("pages_viewed").alias("pages"),
            F.sum("converted").alias("converted"),
        )
    )
    periods = {
        "day": col("dt"),
        "week": week_start("dt"),
        "month": trunc("dt", "month"),
        "all": lit(None).cast("date"),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        user_days.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("dt")).alias("period_start"),
            F.sum("sessions").alias("total_sessions"),
            count_distinct("user_id").alias("users"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias(
                "avg_session_duration_seconds"
            ),
            (F.sum("pages") / F.sum("sessions")).alias("avg_pages_per_session"),
            F.sum("converted").alias("converting_sessions"),
        )
        .drop("period")
    )


def compute_duration_percentiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact session duration percentiles by start date and conversion status."""
    sessions = aggregate_session_totals(events, bought=any_of("purchase"))
    sessions = sessions.withColumn("converted", col("bought").cast("int"))
    histogram = build_histogram(sessions, ["dt", "converted"], "duration_seconds")
    return histogram.groupBy("dt", "converted").agg(
        F.sum("frequency").alias("sessions"),
        *[percentile("duration_seconds", p).alias(f"p{p}_seconds") for p in percents],
        F.max("duration_seconds").alias("max_seconds"),
    )


def compute_hourly_concurrency(events: DataFrame) -> DataFrame:
    """Compute the active session count and peak per-second concurrency for each clock hour.

    A session is clipped to every hour it overlaps, so each hour's running sum covers only its own
    3,600 seconds and is independent of earlier hours.
    """
    first_hour = floor_time("session_start", HOUR_SECONDS)
    offsets = sequence(
        lit(0), seconds_between(first_hour, "session_end"), lit(HOUR_SECONDS)
    )
    session_hours = aggregate_session_totals(events).withColumn(
        "offset", explode(offsets)
    )
    session_hours = session_hours.withColumn(
        "hour_start", add_seconds(first_hour, col("offset"))
    )
    start_second = greatest(seconds_between("hour_start", "session_start"), lit(0))
    end_second = least(
        seconds_between("hour_start", "session_end") + 1, lit(HOUR_SECONDS)
    )
    deltas = stack(lit(2), start_second, lit(1), end_second, lit(-1)).alias(
        "second", "change"
    )
    per_second = session_hours.select("hour_start", deltas).groupBy(
        "hour_start", "second"
    )
    per_second = per_second.agg(
        F.sum("change").alias("change"),
        sum_if(col("change") > 0, "change").alias("entering"),
    )
    concurrency = F.sum("change").over(
        so_far(Window.partitionBy("hour_start").orderBy("second"))
    )
    peak_second = min_by("second", struct(-col("level"), "second"))
    return (
        per_second.withColumn("level", concurrency)
        .groupBy("hour_start")
        .agg(
            F.sum("entering").alias("open_sessions"),
            F.max("level").alias("peak_sessions"),
            add_seconds("hour_start", peak_second).alias("peak_at"),
        )
    )
