"""Streaming attribution of purchases to clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, floor, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import has_event_time, is_event_type
from footfall.functions.times import epoch_seconds
from footfall.operators.commerce import CLICK_LOOKBACK_SECONDS, click_attribution
from footfall.operators.sessions import SESSION_INPUT_COLUMNS
from footfall.operators.skew import skew_join
from footfall.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from footfall.streaming.runtime import EventLog, start_batches
from footfall.streaming.versions import VersionedTable
from footfall.workspace import Scratch

_ATTRIBUTED_PURCHASE_SCHEMA = build_schema(
    purchase_id=STRING,
    user_id=STRING,
    purchase_ts=TIMESTAMP_NTZ,
    recent_clicks=LONG,
    last_click_id=STRING,
    last_click_page=STRING,
)


def click_log(spark: SparkSession, path: str) -> EventLog:
    """Return the log of clicks and purchases processed so far."""
    return EventLog(spark, path, ("event_id", *SESSION_INPUT_COLUMNS))


def attributed_purchase_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of purchases with their click attribution."""
    return VersionedTable(spark, path, _ATTRIBUTED_PURCHASE_SCHEMA, ["purchase_id"])


def start_click_attribution(
    events: DataFrame,
    log: EventLog,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Attribute each purchase on arrival, and recompute it when a matching click arrives late.

    Event time is divided into blocks the length of the lookback window. An event affects only its
    user's purchases in the same or the next block, which look back at most to the previous block.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark) as scratch:
            batch = _with_time_block(batch, "event_ts")
            batch, metrics = scratch.keep_measured(batch, blocks=collect_set("block"))
            log.write(batch_id, batch)
            blocks = {
                block + offset for block in metrics["blocks"] for offset in (-1, 0, 1)
            }
            history_df = log.read(blocks, CLICK_LOOKBACK_SECONDS)
            nearby_df = _filter_to_nearby_blocks(
                history_df, "event_ts", batch, [-1, 0, 1]
            )
            table.write(
                batch_id,
                _filter_to_nearby_blocks(
                    click_attribution(nearby_df), "purchase_ts", batch, [0, 1]
                ),
            )

    clicks_and_purchases_df = events.filter(
        has_event_time() & is_event_type("click", "purchase")
    )
    return start_batches(clicks_and_purchases_df, process_batch, checkpoint, interval)


def _with_time_block(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(
        "block", floor(epoch_seconds(time_column) / CLICK_LOOKBACK_SECONDS)
    )


def _filter_to_nearby_blocks(
    df: DataFrame, time_column: str, batch: DataFrame, offsets: list[int]
) -> DataFrame:
    """Filter ``df`` to rows at the given block ``offsets`` from their user's events in ``batch``."""
    keys_df = batch.select("user_id", "block", explode(lit(offsets)).alias("step"))
    keys_df = keys_df.select(
        "user_id", (col("block") + col("step")).alias("block")
    ).distinct()
    return skew_join(
        _with_time_block(df, time_column), keys_df, ["user_id", "block"], "left_semi"
    )
