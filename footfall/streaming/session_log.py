"""Incremental sessions and daily metrics, updated by merging aggregates, not rereading events.

Each stored session keeps its page hashes so that it can be merged with nearby new events. A batch
reads only the stored sessions close to its event times: open sessions and those adjacent to or
overlapping a late event. It writes only the sessions that it changes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    size,
    to_date,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from footfall.functions.events import has_event_time, is_event_type
from footfall.functions.numbers import safe_divide
from footfall.functions.times import epoch_seconds, from_epoch_seconds
from footfall.operators.skew import earlier, skew_join, so_far
from footfall.schemas import (
    DAILY_METRICS_SCHEMA,
    DATE,
    BOOLEAN,
    FUNNEL_STAGES,
    LONG,
    SESSION_FACTS_SCHEMA,
    SESSION_GAP_SECONDS,
    STRING,
    build_schema,
)
from footfall.sources.lake import ParquetTable
from footfall.streaming.versions import VersionedTable, overlaps_periods
from footfall.workspace import Scratch

_STAGE_FLAGS = [f"has_{stage}" for stage in FUNNEL_STAGES]
_SESSION_SPAN_KEY = ["last", "first", "user_id"]
_STORED_SESSION_SCHEMA = build_schema(
    last=LONG,
    first=LONG,
    user_id=STRING,
    part=LONG,
    num_events=LONG,
    pages_viewed=LONG,
    **dict.fromkeys(_STAGE_FLAGS, BOOLEAN),
    pages=ArrayType(LONG),
)
_PAGES_PER_PART = 10_000

_SUM_COLUMNS = ("users", "sessions", "duration_seconds", "pages_viewed", *_STAGE_FLAGS)


class SessionChanges(NamedTuple):
    """The session facts that a batch removed (``old``) and inserted (``new``)."""

    old: DataFrame
    new: DataFrame


class SessionLog:
    """Session store for one stream. Sessions with very many pages are split into multiple parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, _STORED_SESSION_SCHEMA, [*_SESSION_SPAN_KEY, "part"]
        )

    def read(
        self, ending_from: int | None = None, ending_before: int | None = None
    ) -> DataFrame:
        """Return facts for open and closed sessions, optionally filtered by end epoch second."""
        stored = self.table.read()
        if ending_from is not None:
            stored = stored.filter(col("last") >= ending_from)
        if ending_before is not None:
            stored = stored.filter(col("last") < ending_before)
        return _to_session_facts(stored)

    def containing(
        self, events: DataFrame, periods: list[int], batch_id: int
    ) -> DataFrame:
        """Return stored session rows containing ``events``, given their ``period_index`` values."""
        event_time = epoch_seconds("event_ts")
        spans = events.select(
            "user_id", event_time.alias("first"), event_time.alias("last")
        )
        return self._near(spans, periods, 0, batch_id)

    def add(
        self,
        events: DataFrame,
        batch_id: int,
        scratch: Scratch,
        invalidated: DataFrame | None = None,
    ) -> SessionChanges:
        """Drop any ``invalidated`` sessions, then merge in the timestamped ``events``."""
        page_aggregates, metrics = scratch.keep_measured(
            _aggregate_by_page(events), periods=collect_set(period_index("first"))
        )
        periods = {
            period + offset for period in metrics["periods"] for offset in (-1, 0, 1)
        }
        old = to_merge = scratch.keep(
            self._near(page_aggregates, periods, SESSION_GAP_SECONDS, batch_id)
        )
        if invalidated is not None:
            to_merge = to_merge.join(invalidated, _SESSION_SPAN_KEY, "left_anti")
            old = to_merge.unionByName(invalidated)
        new = scratch.keep(_merge_sessions(page_aggregates, to_merge))
        self.table.write(batch_id, new, old.withColumn("pages", lit(None)))
        return SessionChanges(_to_session_facts(old), _to_session_facts(new))

    def _near(
        self, spans: DataFrame, periods, seconds: int, batch_id: int
    ) -> DataFrame:
        """Return stored rows within ``seconds`` of ``spans``. Each span must fit in one period."""
        spans = spans.groupBy("user_id", period_index("first")).agg(
            F.min("first"), F.max("last")
        )
        spans = spans.toDF("user", "period", "from", "to")
        is_near = (
            greatest(col("from") - col("last"), col("first") - col("to")) <= seconds
        )
        return (
            self.table.read(batch_id)
            .filter(overlaps_periods("first", "last", periods, SESSION_GAP_SECONDS))
            .join(spans, (col("user") == col("user_id")) & is_near, "left_semi")
        )


def period_index(second: Column | str) -> Column:
    """Return an epoch second's 30-minute period. A user's events in one period share a session."""
    return floor(try_divide(second, lit(SESSION_GAP_SECONDS)))


def update_daily_metrics(
    daily: ParquetTable,
    changes: SessionChanges,
    new_user_days: DataFrame,
    batch_id: int,
) -> None:
    """Apply a batch to the running daily sums and overwrite the affected ``daily`` partitions."""
    schema = build_schema(dt=DATE, **dict.fromkeys(_SUM_COLUMNS, LONG), changed_in=LONG)
    sums_table = VersionedTable(daily.spark, f"{daily.path}/_sums", schema, ["dt"])

    def to_deltas(facts: DataFrame, sign: int) -> DataFrame:
        deltas = {name: sign * col(name).cast(LONG) for name in _SUM_COLUMNS[2:]}
        return facts.withColumns({"sessions": lit(sign), **deltas}).select(
            "dt", *_SUM_COLUMNS[1:]
        )

    deltas_and_sums = (
        to_deltas(changes.new, 1)
        .union(to_deltas(changes.old, -1))
        .unionByName(
            new_user_days.select("dt", lit(1).alias("users")), allowMissingColumns=True
        )
        .withColumn("changed_in", lit(batch_id))
        .unionByName(sums_table.read(batch_id))
    )
    sum_aggs = [zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS]
    is_changed = col("changed_in") == batch_id
    daily_sums = deltas_and_sums.groupBy("dt").agg(
        *sum_aggs, F.max("changed_in").alias("changed_in")
    )
    sums_table.write(batch_id, daily_sums.filter(is_changed))
    daily.write_partitions(_to_daily_metrics(sums_table.read().filter(is_changed)))


def _aggregate_by_page(events: DataFrame) -> DataFrame:
    """Aggregate by user, period and page, which reduces high-volume users before the shuffle."""
    event_time = epoch_seconds("event_ts")
    page_hash = when(col("page_url").isNotNull(), xxhash64("page_url")).alias("page")
    grouped = events.filter(has_event_time()).groupBy(
        "user_id", period_index(event_time).alias("period"), page_hash
    )
    return grouped.agg(
        F.min(event_time).alias("first"),
        F.max(event_time).alias("last"),
        count("*").alias("num_events"),
        *[
            F.max(is_event_type(stage)).alias(flag)
            for stage, flag in zip(FUNNEL_STAGES, _STAGE_FLAGS)
        ],
    )


def _merge_sessions(page_aggregates: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new page aggregates with stored sessions and return rows in the storage format."""
    period_keys = ["user_id", "period"]
    flag_aggs = [F.max(flag).alias(flag) for flag in _STAGE_FLAGS]
    stored = stored.withColumn("period", period_index("first"))
    columns = page_aggregates.drop("page").columns
    user_window = Window.partitionBy("user_id").orderBy("period")
    session_window = Window.partitionBy("user_id", "start")
    is_same_session = (
        col("first") - F.max("last").over(earlier(user_window)) <= SESSION_GAP_SECONDS
    )
    session_start = F.max(when(~is_same_session.eqNullSafe(True), col("first"))).over(
        so_far(user_window)
    )
    periods = (
        page_aggregates.select(*columns, lit(1).alias("most_pages"))
        .union(stored.filter("part = 0").select(*columns, "pages_viewed"))
        .groupBy(*period_keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *[F.sum(name).alias(name) for name in ("num_events", "most_pages")],
            *flag_aggs,
        )
        .withColumn("start", session_start)
        .withColumn(
            "parts",
            floor(F.sum("most_pages").over(session_window) / _PAGES_PER_PART) + 1,
        )
    )
    pages = (
        page_aggregates.select(*period_keys, "page")
        .dropna()
        .union(stored.select(*period_keys, explode("pages")))
    )
    pages = skew_join(
        pages, periods.select(*period_keys, "start", "parts"), period_keys
    )
    parts = (
        pages.select("user_id", "start", pmod("page", "parts").alias("part"), "page")
        .union(periods.select("user_id", "start", lit(0), lit(None)))
        .groupBy("user_id", "start", "part")
        .agg(collect_set("page").alias("pages"))
    )
    page_counts = parts.select("user_id", "start", size("pages").alias("pages_viewed"))
    session_metrics = periods.unionByName(
        page_counts, allowMissingColumns=True
    ).groupBy("user_id", "start")
    session_metrics = session_metrics.agg(
        F.max("last").alias("last"),
        *[F.sum(name).alias(name) for name in ("num_events", "pages_viewed")],
        *flag_aggs,
    )
    return skew_join(parts, session_metrics, ["user_id", "start"]).withColumnRenamed(
        "start", "first"
    )


def _to_session_facts(stored: DataFrame) -> DataFrame:
    session_start = from_epoch_seconds("first")
    derived_columns = {
        "session_start": session_start,
        "session_end": from_epoch_seconds("last"),
        "converted": col("has_purchase").cast("int"),
        "duration_seconds": col("last") - col("first"),
        "dt": to_date(session_start),
    }
    return (
        stored.filter("part = 0")
        .withColumns(derived_columns)
        .select(*SESSION_FACTS_SCHEMA.names)
    )


def _to_daily_metrics(daily_sums: DataFrame) -> DataFrame:
    """Derive daily metrics from running sums. Session metrics are null if no session started."""
    session_sums = {
        name: when(col("sessions") > 0, col(name)) for name in _SUM_COLUMNS[1:]
    }
    metric_columns = {
        "daily_active_users": col("users"),
        "total_sessions": session_sums["sessions"],
        "avg_session_duration_seconds": col("duration_seconds")
        / session_sums["sessions"],
        "avg_pages_per_session": col("pages_viewed") / session_sums["sessions"],
        "converting_sessions": session_sums["has_purchase"],
        **{
            f"sessions_with_{stage}": session_sums[f"has_{stage}"]
            for stage in FUNNEL_STAGES
        },
    }
    conversion_rate = safe_divide("sessions_with_purchase", "sessions_with_page_view")
    daily_metrics = daily_sums.withColumns(metric_columns).withColumn(
        "purchase_conversion_rate", conversion_rate
    )
    return daily_metrics.select(*DAILY_METRICS_SCHEMA.names)
