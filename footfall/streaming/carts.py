"""Abandoned cart alerts, raised when no add-to-cart or purchase follows within the timeout.

Event time is divided into blocks the length of the timeout. Only a user's last cart action in a
block can time out, and whether it does depends only on their first action in the next block. The
streaming state is therefore one small aggregate per user and block, regardless of event volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import has_event_time, is_event_type, event_position
from footfall.functions.times import epoch_seconds, from_epoch_seconds, add_seconds
from footfall.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from footfall.sources.lake import ParquetTable
from footfall.streaming.runtime import start_batches
from footfall.streaming.versions import overlaps_periods
from footfall.workspace import Scratch

ABANDONMENT_TIMEOUT_SECONDS = 1_800

_ALERT_SCHEMA = build_schema(
    event_id=STRING, user_id=STRING, page_url=STRING, alert_ts=TIMESTAMP_NTZ
)
_STORED_ALERT_SCHEMA = build_schema(_ALERT_SCHEMA, block=LONG, dt=DATE)
_BLOCK_KEY = ["user_id", "block"]
_BATCHES_PER_COMPACTION = 64


class CartAlerts:
    """Maintains the ``raised`` and ``pending`` alert tables, with one row per alert.

    An alert is pending until the stream's event time passes its timestamp. If a late event shows
    that the cart was not abandoned, the alert is retracted from whichever table contains it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.raised = ParquetTable(
            spark, f"{path}/raised", _STORED_ALERT_SCHEMA, ("dt",), ("block",)
        )
        self.pending = ParquetTable(spark, f"{path}/pending", _STORED_ALERT_SCHEMA)

    def start(
        self, events: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start detecting abandoned carts in a stream of cleaned events."""
        return start_batches(
            _aggregate_blocks(events), self._update, checkpoint, interval
        )

    def flush(self) -> None:
        """Raise all pending alerts. Call this once the input has ended."""
        with Scratch(self._spark) as scratch:
            self._settle(self.pending.read().withColumn("passed", lit(True)), scratch)

    def standing(self) -> DataFrame:
        """Return the alerts that were raised and not retracted."""
        return self.raised.read().select(*_ALERT_SCHEMA.names)

    def _update(self, blocks: DataFrame, batch_id: int) -> None:
        with Scratch(self._spark) as scratch:
            blocks, metrics = scratch.keep_measured(blocks, now=F.max("last_second"))
            pending_df = self.pending.read().join(blocks, _BLOCK_KEY, "left_anti")
            is_due = epoch_seconds("alert_ts") < lit(metrics["now"]).cast(LONG)
            blocks = blocks.drop("last_second").unionByName(pending_df)
            self._settle(blocks.withColumn("passed", is_due.eqNullSafe(True)), scratch)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            self.raised.compact()

    def _settle(self, blocks: DataFrame, scratch: Scratch) -> None:
        """Reconcile the alert tables with ``blocks``. This operation is idempotent."""
        blocks, metrics = scratch.keep_measured(
            blocks, days=collect_set("dt"), numbers=collect_set("block")
        )
        raised_df = self.raised.read_days(metrics["days"])
        raised_df = raised_df.filter(
            overlaps_periods("block", "block", metrics["numbers"], 1)
        )
        raised_df = raised_df.select(*_BLOCK_KEY, col("event_id").alias("raised_id"))
        changes_df, metrics = scratch.keep_measured(
            blocks.join(raised_df, _BLOCK_KEY, "left").filter(
                "not raised_id <=> event_id"
            ),
            withdrawn=collect_set(when(col("raised_id").isNotNull(), col("dt"))),
        )
        if days := metrics["withdrawn"]:
            retained_df = self.raised.read_days(days).join(
                changes_df, _BLOCK_KEY, "left_anti"
            )
            self.raised.replace_days(retained_df, days)
        self.raised.append(changes_df.filter("passed"))
        self.pending.replace(changes_df.filter("event_id is not null and not passed"))


def _aggregate_blocks(events: DataFrame) -> DataFrame:
    """Return the last action time and candidate alert (nulls if none) per user and block.

    Views and clicks only advance event time, and are grouped under a null user.
    """
    is_cart_action = is_event_type("add_to_cart", "purchase")
    in_block = col("shift") == 0
    block = floor(epoch_seconds("event_ts") / ABANDONMENT_TIMEOUT_SECONDS) + col(
        "shift"
    )
    blocks = (
        events.filter(has_event_time())
        .withColumn(
            "shift", explode(when(is_cart_action, lit([0, -1])).otherwise(lit([0])))
        )
        .groupBy(
            when(is_cart_action, col("user_id")).alias("user_id"), block.alias("block")
        )
        .agg(
            F.max(when(in_block, event_position("event_type", "page_url"))).alias(
                "last"
            ),
            F.min(when(~in_block, col("event_ts"))).alias("next_ts"),
        )
    )
    alert_ts = add_seconds("event_ts", ABANDONMENT_TIMEOUT_SECONDS)
    is_abandoned = is_event_type("add_to_cart") & coalesce(
        col("next_ts") > alert_ts, lit(True)
    )
    return (
        blocks.dropna(subset="last")
        .select(*_BLOCK_KEY, "next_ts", "last.*")
        .select(
            *_BLOCK_KEY,
            *[
                when(is_abandoned, col(name)).alias(name)
                for name in ("event_id", "page_url")
            ],
            when(is_abandoned, alert_ts).alias("alert_ts"),
            to_date(
                from_epoch_seconds(col("block") * ABANDONMENT_TIMEOUT_SECONDS)
            ).alias("dt"),
            epoch_seconds("event_ts").alias("last_second"),
        )
    )
