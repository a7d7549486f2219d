"""A seasonal forecast of hourly traffic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    median,
    nullifzero,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from footfall.functions.times import HOUR_SECONDS, floor_time, add_seconds, time_literal


def forecast_hourly_events(
    events: DataFrame, first_day: date, horizon_days: int = 7, history_days: int = 35
) -> DataFrame:
    """Return hourly forecast and actual event counts for ``horizon_days`` days from ``first_day``.

    The forecast is the weekday's median volume, which is robust to sales and outages, times the
    hour's mean share of daily traffic. Both are estimated from the preceding ``history_days`` days,
    ignoring days with no events.
    """
    start = first_day - timedelta(days=history_days)
    end = first_day + timedelta(days=horizon_days)
    event_ts = col("event_ts")
    hourly_counts = (
        events.filter(
            (event_ts >= time_literal(start)) & (event_ts < time_literal(end))
        )
        .groupBy(floor_time(event_ts, HOUR_SECONDS).alias("hour_start"))
        .agg(count("*").alias("actual_events"))
    )
    hour_start = add_seconds(time_literal(start), col("id") * HOUR_SECONDS).alias(
        "hour_start"
    )
    time_spine = events.sparkSession.range((end - start).days * 24).select(hour_start)

    is_history = col("hour_start") < time_literal(first_day)
    historical_count = when(is_history, col("actual_events"))
    day_total = nullifzero(
        F.sum(historical_count).over(Window.partitionBy(to_date("hour_start")))
    )
    weekday_window = Window.partitionBy(weekday(to_date("hour_start")))
    hour_window = Window.partitionBy(hour("hour_start"))
    median_day_total = median("day_total")
    volume = coalesce(
        median_day_total.over(weekday_window), median_day_total.over(hour_window)
    )
    hourly_share = avg(historical_count / col("day_total")).over(hour_window)
    return (
        time_spine.join(hourly_counts, "hour_start", "left")
        .fillna(0)
        .withColumn("day_total", day_total)
        .withColumn("forecast_events", zeroifnull(volume * hourly_share))
        .filter(~is_history)
        .drop("day_total")
    )
