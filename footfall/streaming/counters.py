"""Running totals as streaming aggregations, which pre-aggregate hot keys before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import has_event_time, is_event_type, event_position
from footfall.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from footfall.sources.lake import ParquetTable
from footfall.streaming.runtime import start_batches
from footfall.streaming.versions import VersionedTable
from footfall.workspace import Scratch

_TRAFFIC_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ, window_end=TIMESTAMP_NTZ, event_type=STRING, events=LONG
)
_USER_STATE_SCHEMA = build_schema(
    user_id=STRING,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    events=LONG,
    purchases=LONG,
    last_event_type=STRING,
    last_page=STRING,
)


def traffic_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of event counts per window and type, partitioned by window start week."""
    generated_columns = {"week": "trunc(date(window_start), 'week')"}
    return ParquetTable(
        spark, path, _TRAFFIC_WINDOW_SCHEMA, ("week",), generated=generated_columns
    )


def start_traffic_windows(
    events: DataFrame, table: ParquetTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count events by type in one-hour windows that slide every 15 minutes.

    There is no watermark, so late events are still counted. The state grows by 384 rows a day.
    """
    window = F.window("event_ts", "1 hour", "15 minutes")
    counts_df = events.filter(has_event_time()).groupBy(window, "event_type").count()
    counts_df = counts_df.select("window.start", "window.end", "event_type", "count")

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(batch, ["window_start", "event_type"], keys_move=False)

    return start_batches(
        counts_df.toDF(*_TRAFFIC_WINDOW_SCHEMA.names),
        upsert_batch,
        checkpoint,
        interval,
    )


def user_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of each user's totals and latest event."""
    return VersionedTable(spark, path, _USER_STATE_SCHEMA, ["user_id"])


def start_user_state(
    events: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per user. Out-of-order events are counted but never replace the latest."""
    latest_event = F.max(event_position("event_type", "page_url"))
    user_state = events.filter(has_event_time()).groupBy("user_id")
    user_state = user_state.agg(
        F.min("event_ts").alias("first_seen"),
        latest_event["event_ts"].alias("last_seen"),
        count("*").alias("events"),
        count_if(is_event_type("purchase")).alias("purchases"),
        latest_event["event_type"].alias("last_event_type"),
        latest_event["page_url"].alias("last_page"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it is already written; state advances only when it is read.
        with Scratch(table.spark) as scratch:
            table.write(batch_id, scratch.keep(batch))

    return start_batches(user_state, write_batch, checkpoint, interval)
