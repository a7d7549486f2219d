"""Queries that land, clean and merge events, and audit the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lpad

from footfall.operators import cleaning, deliveries
from footfall.plans import silver
from footfall.plans.merge import merge_batch
from footfall.queries import sql
from footfall.schemas import EVENT_FIELDS
from footfall.sources import inputs, landing
from footfall.sources.lake import ParquetTable, silver_table
from footfall.workspace import Scratch


def restore_bronze_files(spark: SparkSession, sf_dir: str) -> str:
    """Restore the stored raw lines to a new bronze zone and return its path."""
    bronze_path = Scratch(spark).path("bronze")
    landing.land_lines(inputs.landing_lines(spark, sf_dir), bronze_path)
    return bronze_path


def create_silver_table(
    spark: SparkSession, sf_dir: str, hourly: bool = True
) -> ParquetTable:
    """Write the processed events to a new silver table."""
    table = silver_table(spark, Scratch(spark).path("silver"), hourly)
    table.replace(cleaning.with_time_partitions(inputs.processed_events(spark, sf_dir)))
    return table


def land_raw_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write raw events as JSON Lines partitioned by date and hour, and read them back."""
    bronze_path = Scratch(spark).path("bronze")
    landing.land_events(inputs.raw_events(spark, sf_dir), bronze_path)
    hour = lpad(col("landing_hour").cast("string"), 2, "0").alias("hour")
    landed = landing.read_landed(spark, bronze_path)
    return landed.select(*EVENT_FIELDS, col("landing_dt").alias("dt"), hour)


LANDED_EVENTS_SQL = f"""
    SELECT {sql.EVENT_COLUMNS}, landed_at::DATE AS dt, strftime(landed_at, '%H') AS "hour" FROM raw_events
"""


def raw_json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the bronze zone as is, including corrupt records and landing partition columns."""
    return landing.read_landed(spark, restore_bronze_files(spark, sf_dir))


BRONZE_LINES_SQL = f"""
    SELECT {sql.EVENT_COLUMNS}, corrupt_line, landed_at::DATE AS landing_dt,
           hour(landed_at)::INT AS landing_hour
    FROM {sql.LANDED_EVENTS}
"""


def bronze_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the small files from past landing days, then read the bronze zone back."""
    bronze_path = restore_bronze_files(spark, sf_dir)
    landing.archive_closed_days(spark, bronze_path)
    return landing.read_landed(spark, bronze_path)


def clean_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and deduplicate raw events without writing a table."""
    return cleaning.clean(inputs.raw_events(spark, sf_dir))


CLEAN_EVENTS_SQL = (
    f"SELECT *, {sql.PARTITION_COLUMNS} FROM {sql.select_clean_events('raw_events')}"
)


def mended_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean raw events, repairing malformed types and timestamps and dropping undated events."""
    rules = cleaning.CleaningRules(keep_undated=False, mend=True)
    return cleaning.clean(inputs.raw_events(spark, sf_dir), rules)


_LENIENT_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?$"
)

_REPAIRED_DELIVERIES = f"""(
    WITH pieces AS (
        SELECT *, trim("timestamp") AS sent,
               unnest(regexp_extract(sent, '{_LENIENT_TIMESTAMP_PATTERN}', ['d', 't', 'sign', 'h', 'm']))
        FROM raw_events
    ), times AS (
        SELECT *, CASE WHEN regexp_full_match(sent, '[0-9]{{13}}')
                           THEN make_timestamp(try_cast(sent[:10] AS BIGINT) * 1000000)
                       ELSE try_strptime(d || ' ' || t, '%Y-%m-%d %H:%M:%S') - to_minutes(coalesce(
                           try_cast(sign || h AS INT) * 60 + try_cast(sign || m AS INT), 0))
                  END AS meant
        FROM pieces)
    SELECT event_id, user_id, session_id, lower(trim(event_type)) AS event_type, page_url,
           strftime(meant, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp"
    FROM times)"""

REPAIRED_EVENTS_SQL = f"SELECT *, {sql.PARTITION_COLUMNS} FROM {sql.select_clean_events(_REPAIRED_DELIVERIES)}"


def bronze_to_silver_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cleaning job on the landed files and return the silver table."""
    output_path = Scratch(spark).path("silver")
    silver.run_cleaning(spark, restore_bronze_files(spark, sf_dir), output_path)
    return silver_table(spark, output_path).read()


SILVER_FROM_LINES_SQL = f"SELECT *, {sql.PARTITION_COLUMNS} FROM {sql.select_clean_events(sql.LANDED_EVENTS)}"


def silver_partition_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the hourly silver partitions in a batch; return row counts before and after."""
    batch = inputs.raw_events(spark, sf_dir)
    return silver.overwrite_with_audit(batch, create_silver_table(spark, sf_dir))


OVERWRITTEN_PARTITIONS_SQL = f"""
    SELECT dt, "hour", if(fresh > 0, fresh, previous_rows) AS event_rows, previous_rows,
           fresh > 0 AS written
    FROM (SELECT {sql.PARTITION_COLUMNS}, count(*) FILTER (in_batch) AS fresh,
                 count(*) FILTER (NOT in_batch) AS previous_rows
          FROM (SELECT event_ts, false AS in_batch FROM processed_events
                UNION ALL SELECT event_ts, true FROM {sql.select_clean_events("raw_events")})
          GROUP BY 1, 2)
"""


def silver_event_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a batch into silver by event ID; return the table with each event's outcome."""
    table = create_silver_table(spark, sf_dir)
    changes = merge_batch(inputs.raw_events(spark, sf_dir), table)
    outcomes = changes.winners.select("event_id", "outcome")
    return (
        table.read().join(outcomes, "event_id", "left").fillna({"outcome": "unchanged"})
    )


MERGED_SILVER_SQL = f"""
    SELECT *, {sql.PARTITION_COLUMNS},
           CASE WHEN event_id NOT IN (SELECT event_id FROM processed_events) THEN 'inserted'
                WHEN event_id IN (SELECT event_id FROM (
                         SELECT {sql.EVENT_COLUMNS}, event_ts FROM processed_events
                         INTERSECT FROM {sql.MERGED_EVENTS})) THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM {sql.MERGED_EVENTS}
"""


def rejected_events_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rows rejected by cleaning to a quarantine table, with their rejection reason."""
    table = silver.quarantine_table(spark, Scratch(spark).path("quarantine"))
    silver.write_rejected(inputs.raw_events(spark, sf_dir), table)
    return table.read()


_WITH_REJECTION_REASONS = f"""(
    SELECT *, CASE WHEN event_id IS NULL OR user_id IS NULL OR "timestamp" IS NULL
                       THEN 'missing_field'
                   WHEN NOT is_valid THEN 'unknown_type'
                   WHEN row_number() OVER (PARTITION BY is_valid, event_id
                                           ORDER BY {sql.DEDUP_ORDER}, landed_at) > 1
                       THEN 'duplicate' END AS reason
    FROM (SELECT *, {sql.EVENT_TIME} AS event_ts, {sql.IS_VALID} AS is_valid FROM raw_events))"""

REJECTED_DELIVERIES_SQL = f"""
    SELECT {sql.EVENT_COLUMNS}, landed_at, reason FROM {_WITH_REJECTION_REASONS} WHERE reason IS NOT NULL
"""


def clean_counts_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows read, kept and rejected (by reason) for each landing day."""
    return cleaning.count_by_reason(inputs.raw_events(spark, sf_dir))


COUNTS_BY_REASON_SQL = f"""
    SELECT landed_at::DATE AS landing_dt, count(*) AS raw_rows,
           count(*) FILTER (reason = 'missing_field') AS missing_field_rows,
           count(*) FILTER (reason = 'unknown_type') AS unknown_type_rows,
           count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
           count(*) FILTER (reason IS NULL) AS kept_rows,
           count(*) FILTER (reason IS NULL AND event_ts IS NULL) AS kept_undated_rows
    FROM {_WITH_REJECTION_REASONS}
    GROUP BY 1
"""


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find redelivered events, with their distinct version count and arrival time spread."""
    return deliveries.duplicate_deliveries(
        inputs.raw_events(spark, sf_dir), inputs.processed_events(spark, sf_dir)
    )


DUPLICATE_DELIVERIES_SQL = """
    SELECT * FROM (
        SELECT event_id, count(*) AS deliveries,
               count(DISTINCT [user_id, session_id, event_type, page_url, "timestamp"]) AS versions,
               min(landed_at) AS first_landed_at,
               date_diff('second', min(landed_at), max(landed_at)) AS spread_seconds,
               event_id IN (SELECT event_id FROM processed_events) AS already_processed
        FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id)
    WHERE deliveries > 1 OR already_processed
"""


def landing_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure arrival delay per landing hour, to tune lookback windows and lateness thresholds."""
    return deliveries.landing_lateness(inputs.raw_events(spark, sf_dir))


LANDING_LATENESS_SQL = f"""
    SELECT landed_at::DATE AS landing_dt, hour(landed_at)::INT AS landing_hour,
           count(*) AS landed_rows, count(*) FILTER (delay IS NULL) AS unreadable_rows,
           count(*) FILTER (date_trunc('hour', event_ts) <> date_trunc('hour', landed_at))
               AS other_hour_rows,
           count(*) FILTER (event_ts::DATE <> landed_at::DATE) AS other_day_rows,
           count(*) FILTER (delay < 0) AS future_rows, max(delay) AS max_delay_seconds,
           quantile_disc(delay, 0.5) AS median_delay_seconds
    FROM (SELECT landed_at, {sql.EVENT_TIME} AS event_ts,
                 date_diff('second', event_ts, landed_at) AS delay
          FROM raw_events)
    GROUP BY 1, 2
"""


def arrival_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure data completeness at and after the end of each day, to schedule the daily run."""
    return deliveries.arrival_completeness(inputs.raw_events(spark, sf_dir))


ARRIVAL_COMPLETENESS_SQL = f"""
    SELECT event_ts::DATE AS dt, wait_hours,
           count(*) FILTER (first_landed < event_ts::DATE + to_hours(24 + wait_hours))
               AS arrived_events,
           count(*) AS events, arrived_events / count(*) AS completeness
    FROM {sql.select_clean_events("raw_events")}
    JOIN (SELECT event_id, min(landed_at) AS first_landed
          FROM raw_events WHERE {sql.IS_VALID} GROUP BY 1) USING (event_id),
         (VALUES (0), (1), (6), (24), (72)) AS waits(wait_hours)
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
"""


def raw_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile raw JSON fields and types per landing day, to detect upstream schema drift."""
    return deliveries.schema_drift(inputs.landing_lines(spark, sf_dir))


SCHEMA_DRIFT_SQL = f"""
    WITH objects AS (
        SELECT landed_at::DATE AS landing_dt, line,
               count(*) OVER (PARTITION BY landed_at::DATE) AS objects_that_day
        FROM landing_lines WHERE {sql.IS_JSON_OBJECT}
    ), fields AS (
        SELECT *, json_type(line, '$."' || field_name || '"') AS kind
        FROM (SELECT *, unnest(list_distinct(json_keys(line))) AS field_name FROM objects)
    )
    SELECT *, min(landing_dt) OVER (PARTITION BY field_name, json_type) AS first_seen_dt
    FROM (SELECT landing_dt, field_name,
                 CASE WHEN kind = 'VARCHAR' THEN 'string'
                      WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                      ELSE lower(kind) END AS json_type,
                 count(*) AS line_count, count(*) / max(objects_that_day) AS share,
                 bool_and(kind IN ('VARCHAR', 'NULL') AND field_name IN (
                     'event_id', 'user_id', 'session_id', 'event_type', 'page_url', 'timestamp'))
                     AS expected
          FROM fields GROUP BY 1, 2, 3)
"""
