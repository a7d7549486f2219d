"""Clean raw deliveries into events: validate, parse event times and deduplicate by event id.

Deduplication keeps the ``min`` of a struct for each id. Partial aggregation runs before the
shuffle, so even a heavily retried event costs one row per task, and the result is deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    trim,
    when,
    zeroifnull,
)

from footfall.functions.times import hour_label, parse_event_time, normalize_event_time
from footfall.operators.checks import is_any_null, is_not_one_of
from footfall.schemas import (
    DELIVERY_SCHEMA,
    FUNNEL_STAGES,
    REQUIRED_FIELDS,
    SILVER_EVENT_SCHEMA,
)

MISSING_FIELD = "missing_field"
UNKNOWN_TYPE = "unknown_type"
UNREADABLE_TIME = "unreadable_time"
DUPLICATE = "duplicate"

# Keep the earliest record of each event; the other fields break ties. Nulls sort first.
DEDUP_ORDER = (
    "event_ts",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "timestamp",
)


@dataclass(frozen=True)
class CleaningRules:
    """Validation options. Required fields must always be non-null, though they may be empty.

    Attributes:
        event_types: The accepted types. Those outside the funnel count as activity only.
        keep_undated: Whether to keep events with an unparseable time, with a null ``event_ts``.
        mend: Whether to normalize the format of event types and timestamps before validation.
    """

    event_types: tuple[str, ...] = FUNNEL_STAGES
    keep_undated: bool = True
    mend: bool = False


DEFAULT_RULES = CleaningRules()


def validate_deliveries(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``event_ts`` (null if unparseable) and ``defect`` (rejection reason, null if valid)."""
    if rules.mend:
        deliveries = _repair_fields(deliveries, rules.event_types)
    defect = when(is_any_null(*REQUIRED_FIELDS), MISSING_FIELD)
    defect = defect.when(is_not_one_of("event_type", rules.event_types), UNKNOWN_TYPE)
    if not rules.keep_undated:
        defect = defect.when(is_any_null("event_ts"), UNREADABLE_TIME)
    parsed = deliveries.withColumn("event_ts", parse_event_time("timestamp"))
    return parsed.withColumn("defect", defect)


def filter_valid_deliveries(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the deliveries that pass validation, with ``event_ts`` added."""
    return validate_deliveries(deliveries, rules).filter(_is_valid()).drop("defect")


def with_time_partitions(events: DataFrame) -> DataFrame:
    """Derive the ``dt`` and ``hour`` partition columns from event time, not landing time."""
    return events.withColumns(
        {"dt": to_date("event_ts"), "hour": hour_label("event_ts")}
    )


def deduplicate_events(
    events: DataFrame, *aggs: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Keep one record per event id and ``by`` key, computing ``aggs`` over all its records."""
    first_record = F.min(struct(*DEDUP_ORDER)).alias("copy")
    deduplicated = events.groupBy("event_id", *by).agg(first_record, *aggs)
    return with_time_partitions(deduplicated.select("*", "copy.*").drop("copy"))


def clean(deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return valid, deduplicated events in the silver schema."""
    return deduplicate_events(filter_valid_deliveries(deliveries, rules)).select(
        *SILVER_EVENT_SCHEMA.names
    )


def clean_with_counts(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``clean`` plus one placeholder row for each ``defect`` that occurs.

    The ``deliveries`` column counts the input rows that each row represents, so a job can reconcile
    its input counts in the same pass that writes its output.
    """
    id_if_valid = when(_is_valid(), col("event_id"))
    validated = validate_deliveries(deliveries, rules).withColumn(
        "event_id", id_if_valid
    )
    return deduplicate_events(validated, count("*").alias("deliveries"), by=("defect",))


def rejected(deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return every delivery that cleaning drops, with its rejection ``reason``.

    Duplicates are flagged in two phases: first within each input partition, then across partitions
    among the one remaining record per event from each.
    """
    dedup_window = Window.partitionBy("event_id", "defect", "heat").orderBy(
        *DEDUP_ORDER, "landed_at"
    )
    reason = coalesce("defect", when(row_number().over(dedup_window) > 1, DUPLICATE))
    return (
        validate_deliveries(deliveries, rules)
        .withColumn("heat", spark_partition_id())
        .withColumn("defect", reason)
        .withColumn("heat", when(~_is_valid(), col("heat")))
        .withColumn("defect", reason)
        .filter(~_is_valid())
        .select(*DELIVERY_SCHEMA.names, col("defect").alias("reason"))
    )


def count_by_reason(deliveries: DataFrame) -> DataFrame:
    """Count the rows read, dropped (by reason) and kept for each landing day."""
    landed = validate_deliveries(deliveries).groupBy(
        to_date("landed_at").alias("landing_dt")
    )
    landed = landed.agg(
        count("*").alias("raw_rows"),
        count_if(col("defect") == MISSING_FIELD).alias("missing_field_rows"),
        count_if(col("defect") == UNKNOWN_TYPE).alias("unknown_type_rows"),
        count_if(_is_valid()).alias("valid_rows"),
    )
    first_record = F.min(struct(*DEDUP_ORDER, "landed_at")).alias("winner")
    deduplicated = (
        filter_valid_deliveries(deliveries).groupBy("event_id").agg(first_record)
    )
    kept_counts = deduplicated.groupBy(
        to_date("winner.landed_at").alias("landing_dt")
    ).agg(
        count("*").alias("kept"),
        count_if(col("winner.event_ts").isNull()).alias("undated"),
    )
    return landed.join(kept_counts, "landing_dt", "left").select(
        "landing_dt",
        "raw_rows",
        "missing_field_rows",
        "unknown_type_rows",
        (col("valid_rows") - zeroifnull("kept")).alias("duplicate_rows"),
        zeroifnull("kept").alias("kept_rows"),
        zeroifnull("undated").alias("kept_undated_rows"),
    )


def _is_valid() -> Column:
    return col("defect").isNull()


def _repair_fields(deliveries: DataFrame, event_types: tuple[str, ...]) -> DataFrame:
    normalized_type = lower(trim("event_type"))
    is_unparseable = parse_event_time("timestamp").isNull()
    repairs = {
        "event_type": when(normalized_type.isin(*event_types), normalized_type),
        "timestamp": when(is_unparseable, normalize_event_time("timestamp")),
    }
    return deliveries.withColumns(
        {name: coalesce(expr, name) for name, expr in repairs.items()}
    )
