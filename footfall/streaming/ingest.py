"""Streaming ingestion of landed events into silver, and data quality monitoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, collect_set, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import HOUR_SECONDS, floor_time
from footfall.operators import cleaning
from footfall.schemas import (
    DOUBLE,
    EVENT_FIELDS,
    BOOLEAN,
    LONG,
    TIMESTAMP_NTZ,
    build_schema,
)
from footfall.sources.lake import ParquetTable
from footfall.streaming.runtime import split_totals, start_batches, with_key_totals
from footfall.workspace import Scratch, observe

log = logging.getLogger(__name__)

ALERT_MIN_ROWS = 20
MAX_INVALID_PERCENT = 10

_HOURLY_QUALITY_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ,
    landed_rows=LONG,
    invalid_rows=LONG,
    invalid_rate=DOUBLE,
    alert=BOOLEAN,
)


def start_cleaning_stream(
    landed_df: DataFrame,
    silver: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
) -> StreamingQuery:
    """Validate and deduplicate landed events, appending each to silver exactly once.

    Duplicates can arrive arbitrarily late, so the on-disk state counts deliveries per event ID.
    """
    valid_df = cleaning.filter_valid_deliveries(landed_df.select(*EVENT_FIELDS), rules)
    may_be_retry = silver.exists()
    silver.forbid_rewrites()

    def append_new_events(batch: DataFrame, _: int) -> None:
        nonlocal may_be_retry
        with Scratch(silver.spark) as scratch:
            deliveries, totals_df = split_totals(batch, scratch)
            events = cleaning.deduplicate_events(deliveries, count("*").alias("copies"))
            events = events.join(totals_df, "event_id").filter("copies = seen")
            if may_be_retry:
                # Only the first batch after a restart can be a retry of a partially written batch.
                partition_names = collect_set(silver.partition_of_row())
                events, metrics = scratch.keep_measured(events, hours=partition_names)
                events = events.join(
                    silver.read(metrics["hours"]), "event_id", "left_anti"
                )
            silver.append(events)
        may_be_retry = False

    return start_batches(
        with_key_totals(valid_df, ["event_id"]), append_new_events, checkpoint, interval
    )


def hourly_quality_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of hourly landed and invalid delivery counts, with an alert flag."""
    return ParquetTable(
        spark,
        path,
        _HOURLY_QUALITY_SCHEMA,
        ("dt",),
        generated={"dt": "date(hour_start)"},
    )


def start_quality_watch(
    deliveries: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_quality_table`` and log a warning for each hour that triggers an alert."""
    landed_rows = col("landed_rows")
    invalid_rows = col("invalid_rows")
    should_alert = (landed_rows >= ALERT_MIN_ROWS) & (
        invalid_rows * 100 > landed_rows * MAX_INVALID_PERCENT
    )
    hourly_df = (
        cleaning.validate_deliveries(deliveries)
        .groupBy(floor_time("landed_at", HOUR_SECONDS).alias("hour_start"))
        .agg(count("*").alias("landed_rows"), count("defect").alias("invalid_rows"))
        .withColumns(
            {"invalid_rate": invalid_rows / landed_rows, "alert": should_alert}
        )
    )

    def upsert_and_log_alerts(batch: DataFrame, _: int) -> None:
        details = struct(col("hour_start").cast("string"), invalid_rows, landed_rows)
        batch, observation = observe(
            batch, alerts=collect_list(when(should_alert, details))
        )
        table.upsert(batch, ["hour_start"], keys_move=False)
        for alert in sorted(observation.get["alerts"]):
            log.warning("in the hour from %s, %d of %d deliveries are invalid", *alert)

    return start_batches(hourly_df, upsert_and_log_alerts, checkpoint, interval)
