"""Audits of landed data: duplicate deliveries, late arrivals and JSON schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    inline,
    lit,
    map_from_arrays,
    struct,
    to_date,
    transform,
    when,
)

from footfall.functions.json_lines import json_type, typed_fields
from footfall.functions.numbers import sum_if
from footfall.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    parse_event_time,
    seconds_between,
)
from footfall.operators.cleaning import filter_valid_deliveries
from footfall.operators.percentiles import build_histogram, percentile
from footfall.schemas import EVENT_FIELDS
from footfall.workspace import materialize


def duplicate_deliveries(deliveries: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row per event id that was delivered more than once or is already in silver."""
    with_ids = deliveries.filter(col("event_id").isNotNull())
    payload = struct(*[name for name in EVENT_FIELDS if name != "event_id"])
    summary = with_ids.groupBy("event_id").agg(
        count("*").alias("deliveries"),
        count_distinct(payload).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        seconds_between(F.min("landed_at"), F.max("landed_at")).alias("spread_seconds"),
    )
    # Semi-join silver to the batch's ids first; for a small batch this avoids shuffling silver.
    processed = silver.join(
        with_ids.select("event_id").distinct(), "event_id", "left_semi"
    )
    processed = processed.select("event_id", lit(True).alias("already_processed"))
    return (
        summary.join(processed, "event_id", "left")
        .fillna({"already_processed": False})
        .filter((col("deliveries") > 1) | col("already_processed"))
    )


def landing_lateness(deliveries: DataFrame) -> DataFrame:
    """Summarize the delay between event time and landing time for each landing hour."""
    hour_key = ["landing_dt", "landing_hour"]
    delays = deliveries.withColumn("event_ts", parse_event_time("timestamp")).select(
        "event_ts",
        to_date("landed_at").alias("landing_dt"),
        hour("landed_at").alias("landing_hour"),
        seconds_between("event_ts", "landed_at").alias("delay"),
    )
    day_differs = to_date("event_ts") != col("landing_dt")
    hour_differs = day_differs | (hour("event_ts") != col("landing_hour"))
    mismatches = count_if(hour_differs).alias("other_hour"), count_if(
        day_differs
    ).alias("other_day")
    histogram = build_histogram(delays, hour_key, "delay", *mismatches)
    return histogram.groupBy(*hour_key).agg(
        F.sum("frequency").alias("landed_rows"),
        sum_if(col("delay").isNull(), "frequency").alias("unreadable_rows"),
        F.sum("other_hour").alias("other_hour_rows"),
        F.sum("other_day").alias("other_day_rows"),
        sum_if(col("delay") < 0, "frequency").alias("future_rows"),
        F.max("delay").alias("max_delay_seconds"),
        percentile("delay", 50).alias("median_delay_seconds"),
    )


def arrival_completeness(
    deliveries: DataFrame, wait_hours: Sequence[int] = (0, 1, 6, 24, 72)
) -> DataFrame:
    """Compute the share of each day's clean events that had landed ``wait_hours`` after its end.

    Use this to decide how long after midnight to start the daily run, and how far back to refresh.
    """
    events = filter_valid_deliveries(deliveries).groupBy("event_id")
    events = events.agg(
        # Deduplication prefers a record with a null event time, which belongs to no day.
        when(count("event_ts") == count("*"), to_date(F.min("event_ts"))).alias("dt"),
        F.min("landed_at").alias("landed_at"),
    )
    lateness = (
        seconds_between(col("dt").cast("timestamp_ntz"), "landed_at") - DAY_SECONDS
    )
    arrived = array(
        *[count_if(lateness < hours * HOUR_SECONDS) for hours in wait_hours]
    )
    arrived_by_wait = explode(map_from_arrays(lit(list(wait_hours)), "arrived"))
    return (
        events.dropna(subset="dt")
        .groupBy("dt")
        .agg(count("*").alias("events"), arrived.alias("arrived"))
        .select("dt", arrived_by_wait.alias("wait_hours", "arrived_events"), "events")
        .withColumn("completeness", col("arrived_events") / col("events"))
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types observed on each landing day."""

    def describe_field(entry):
        return struct(
            entry["key"].alias("name"), json_type(entry["value"]).alias("type")
        )

    # Append one null entry per object to count the day's objects in the same pass.
    fields = array_append(
        transform(typed_fields(col("line")), describe_field), lit(None)
    )
    counts = materialize(
        lines.select(to_date("landed_at").alias("landing_dt"), inline(fields))
        .groupBy(
            "landing_dt",
            col("name").alias("field_name"),
            col("type").alias("json_type"),
        )
        .agg(count("*").alias("line_count"))
    )
    is_field = col("field_name").isNotNull()
    totals = counts.filter(~is_field).select(
        "landing_dt", col("line_count").alias("objects")
    )
    is_expected = col("field_name").isin(*EVENT_FIELDS) & col("json_type").isin(
        "string", "null"
    )
    field_window = Window.partitionBy("field_name", "json_type")
    return (
        counts.filter(is_field)
        .join(totals, "landing_dt")
        .withColumns(
            {
                "share": col("line_count") / col("objects"),
                "expected": is_expected,
                "first_seen_dt": F.min("landing_dt").over(field_window),
            }
        )
        .drop("objects")
    )
