"""Streaming sessionization and daily metrics.

``start_sessions`` and ``start_delivery_sessions`` maintain tables that include open sessions, so no
flush is needed when the input ends, and a late event extends, merges or shifts sessions just as it
would in a full recompute. ``FinishedSessions`` instead emits each session once, when it closes.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import has_event_time
from footfall.functions.times import HOUR_SECONDS, epoch_seconds, seconds_between
from footfall.operators.cleaning import (
    DEDUP_ORDER,
    CleaningRules,
    validate_deliveries,
    deduplicate_events,
)
from footfall.operators.sessions import SESSION_INPUT_COLUMNS
from footfall.operators.skew import skew_join
from footfall.schemas import (
    DELIVERY_SCHEMA,
    INT,
    LONG,
    SESSION_GAP_SECONDS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from footfall.sources.lake import ParquetTable
from footfall.streaming.runtime import (
    EventLog,
    split_totals,
    start_append_stream,
    start_batches,
    with_key_totals,
)
from footfall.streaming.session_log import (
    SessionLog,
    period_index,
    update_daily_metrics,
)
from footfall.streaming.versions import VersionedTable
from footfall.workspace import Scratch

log = logging.getLogger(__name__)

_EVENT_COLUMNS = ("event_id", *DEDUP_ORDER)
_FINISHED_SESSION_SCHEMA = build_schema(
    user_id=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    num_events=LONG,
    converted=INT,
    batch=LONG,
)
_LATE_EVENT_SCHEMA = build_schema(
    event_id=STRING,
    user_id=STRING,
    event_ts=TIMESTAMP_NTZ,
    event_type=STRING,
    page_url=STRING,
    batch=LONG,
)
_WATERMARK_SCHEMA = build_schema(name=STRING, median=LONG, horizon=LONG)
_MIN_EPOCH_SECONDS = -(2**62)


def start_sessions(
    events: DataFrame,
    sessions: SessionLog,
    checkpoint: str,
    interval: str | None = None,
    daily: ParquetTable | None = None,
) -> StreamingQuery:
    """Maintain the sessions, and optionally the daily table, from a stream of clean events."""
    events = events.filter(has_event_time()).select(
        *SESSION_INPUT_COLUMNS, to_date("event_ts").alias("dt")
    )
    user_day_keys = ["user_id", "dt"]

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        with Scratch(events.sparkSession) as scratch:
            sessions.add(batch, batch_id, scratch)

    def update_sessions_and_metrics(batch: DataFrame, batch_id: int) -> None:
        with Scratch(events.sparkSession) as scratch:
            batch_events, totals = split_totals(batch, scratch)
            user_days = (
                batch_events.groupBy(*user_day_keys).count().join(totals, user_day_keys)
            )
            new_user_days = user_days.filter("count = seen")
            update_daily_metrics(
                daily,
                sessions.add(batch_events, batch_id, scratch),
                new_user_days,
                batch_id,
            )

    if daily:
        return start_batches(
            with_key_totals(events, user_day_keys),
            update_sessions_and_metrics,
            checkpoint,
            interval,
        )
    return start_batches(events, update_sessions, checkpoint, interval)


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of deliveries rejected by a stream, partitioned by reason."""
    return ParquetTable(
        spark, path, build_schema(DELIVERY_SCHEMA, reason=STRING), ("reason",)
    )


def delivered_event_log(spark: SparkSession, path: str) -> EventLog:
    """Return the log of deduplicated events used by ``start_delivery_sessions``."""
    return EventLog(spark, path, _EVENT_COLUMNS)


def start_delivery_sessions(
    deliveries: DataFrame,
    events: EventLog,
    sessions: SessionLog,
    set_aside: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
    tolerance_seconds: int = HOUR_SECONDS,
) -> list[StreamingQuery]:
    """Maintain the sessions from raw deliveries.

    A delivery is quarantined in ``set_aside`` if it is invalid, has no parseable event time or
    arrives more than ``tolerance_seconds`` from its event time. The rest are deduplicated by event
    ID, keeping the first record in ``DEDUP_ORDER``. Streaming state holds only the count and
    event-time range of each ID's duplicates; the range is used to locate the event in the log.
    """
    exceeds_tolerance = (
        F.abs(seconds_between("event_ts", "landed_at")) > tolerance_seconds
    )
    validated = validate_deliveries(deliveries, CleaningRules(keep_undated=False))
    validated = validated.withColumn(
        "reason", coalesce("defect", when(exceeds_tolerance, "not_on_time"))
    )
    is_valid = col("reason").isNull()
    event_time = epoch_seconds("event_ts")
    time_bounds = F.min(event_time).alias("first"), F.max(event_time).alias("last")
    events_with_totals = with_key_totals(
        validated.filter(is_valid).select(*_EVENT_COLUMNS), ["event_id"], *time_bounds
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(deliveries.sparkSession) as scratch:
            upserts, metrics = scratch.keep_measured(
                _deduplicate_against_log(
                    *split_totals(batch, scratch), events, batch_id, scratch
                ),
                beaten=collect_set(period_index(epoch_seconds("beaten.event_ts"))),
            )
            added = upserts.select(*_EVENT_COLUMNS)
            removed = upserts.dropna(subset="beaten").select("event_id", "beaten.*")
            events.write(batch_id, added, removed)
            invalidated = None
            if metrics["beaten"]:
                # Removing an event can split a session, so rebuild it from its remaining events.
                invalidated = scratch.keep(
                    sessions.containing(removed, metrics["beaten"], batch_id)
                )
                session_events = _read_session_events(
                    invalidated, events, batch_id, scratch
                )
                added = added.union(
                    session_events.join(removed, "event_id", "left_anti").select(
                        *_EVENT_COLUMNS
                    )
                )
            sessions.add(added, batch_id, scratch, invalidated)

    return [
        start_append_stream(
            validated.filter(~is_valid), set_aside, f"{checkpoint}/set_aside", interval
        ),
        start_batches(
            events_with_totals, process_batch, f"{checkpoint}/sessions", interval
        ),
    ]


def _deduplicate_against_log(
    batch_events: DataFrame,
    totals: DataFrame,
    events: EventLog,
    batch_id: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the deduplicated events to upsert, with any superseded log record in ``beaten``."""
    candidates, metrics = scratch.keep_measured(
        deduplicate_events(batch_events, count("*").alias("copies"))
        .join(totals, "event_id")
        .filter(epoch_seconds("event_ts") == col("first")),
        spans=collect_set(
            when(col("seen") > col("copies"), struct(*_boundary_periods()))
        ),
    )
    periods = {
        period for first, last in metrics["spans"] for period in range(first, last + 1)
    }
    logged_events = events.read(periods, SESSION_GAP_SECONDS, batch_id)
    logged_events = logged_events.select(
        "event_id", struct(*DEDUP_ORDER).alias("beaten")
    )
    should_upsert = col("beaten").isNull() | (struct(*DEDUP_ORDER) < col("beaten"))
    return candidates.join(logged_events, "event_id", "left").filter(should_upsert)


def _read_session_events(
    sessions: DataFrame, events: EventLog, batch_id: int, scratch: Scratch
) -> DataFrame:
    """Read the logged events that belong to the given stored sessions."""
    period = explode(sequence(*_boundary_periods())).alias("period")
    user_periods = sessions.filter("part = 0").select("user_id", period)
    user_periods, metrics = scratch.keep_measured(
        user_periods, periods=collect_set("period")
    )
    logged_events = events.read(metrics["periods"], SESSION_GAP_SECONDS, batch_id)
    logged_events = logged_events.withColumn("period", period_index("second"))
    return skew_join(logged_events, user_periods, ["user_id", "period"], "left_semi")


def _boundary_periods() -> list[Column]:
    return [period_index(name).alias(name) for name in ("first", "last")]


class FinishedSessions:
    """A feed of closed sessions, for consumers that act when a session ends.

    Stream time is the lower of the median event times of two consecutive batches, so neither a few
    fast client clocks nor a single outlier batch can advance it. The watermark (``horizon``) trails
    it by ``lateness_seconds``. A session is emitted once the watermark passes its timeout. Events
    older than the watermark are written to ``late`` and their count is logged.
    Every timestamped event is therefore accounted for in exactly one of the two tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness_seconds: int = HOUR_SECONDS
    ):
        self.finished = ParquetTable(
            spark, f"{path}/finished", _FINISHED_SESSION_SCHEMA, ("batch",)
        )
        self.late = ParquetTable(spark, f"{path}/late", _LATE_EVENT_SCHEMA, ("batch",))
        self._sessions = SessionLog(spark, f"{path}/sessions")
        self._clock = VersionedTable(
            spark, f"{path}/clock", _WATERMARK_SCHEMA, ["name"]
        )
        self._spark = spark
        self._lateness = lateness_seconds

    def start(
        self, events: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of clean events."""
        return start_batches(
            events.filter(has_event_time()), self._update, checkpoint, interval
        )

    def flush(self) -> None:
        """Emit the open sessions at the end of input. A subsequent batch overwrites this output."""
        next_batch_id = self._clock.batches()
        self._hand_on(next_batch_id, self._clock_before(next_batch_id)[1], None)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        previous_median, horizon = self._clock_before(batch_id)
        event_time = epoch_seconds("event_ts")
        with Scratch(self._spark) as scratch:
            batch, metrics = scratch.keep_measured(
                batch,
                median=percentile_approx(event_time, 0.5),
                late=count_if(event_time < horizon),
            )
            if metrics["late"]:
                late_events = batch.filter(event_time < horizon).withColumn(
                    "batch", lit(batch_id)
                )
                self.late.write_partitions(late_events)
                log.warning(
                    "%d events of batch %d came too late", metrics["late"], batch_id
                )
            self._sessions.add(batch.filter(event_time >= horizon), batch_id, scratch)
        current_median = (
            _MIN_EPOCH_SECONDS if metrics["median"] is None else metrics["median"]
        )
        state = (
            "stream",
            current_median,
            max(horizon, min(previous_median, current_median) - self._lateness),
        )
        state_df = (
            self._spark.range(0, 1, 1, 1)
            .select(*map(lit, state))
            .toDF(*_WATERMARK_SCHEMA.names)
        )
        self._clock.write(batch_id, state_df)
        self._hand_on(batch_id, horizon, self._clock_before(batch_id + 1)[1])

    def _clock_before(self, batch_id: int) -> tuple[int, int]:
        state = self._clock.read(batch_id).select("median", "horizon").first()
        return state or (_MIN_EPOCH_SECONDS, _MIN_EPOCH_SECONDS)

    def _hand_on(self, batch_id: int, horizon: int, next_horizon: int | None) -> None:
        ending_before = (
            None if next_horizon is None else next_horizon - SESSION_GAP_SECONDS
        )
        sessions = self._sessions.read(horizon - SESSION_GAP_SECONDS, ending_before)
        sessions = sessions.withColumn("batch", lit(batch_id))
        self.finished.replace_partitions(sessions, [f"batch={batch_id}"])
