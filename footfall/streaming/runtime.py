"""Shared streaming utilities: query startup, stateful per-key aggregates and an event log."""

from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.events import has_event_time
from footfall.functions.times import epoch_seconds
from footfall.schemas import LONG, SILVER_EVENT_SCHEMA, build_schema
from footfall.session import overridden
from footfall.sources.lake import ParquetTable
from footfall.streaming.versions import VersionedTable, overlaps_periods
from footfall.workspace import Scratch

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given.

    State is stored off-heap in RocksDB unless the Spark session is configured otherwise.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as stack:
        for key, value in _ROCKSDB_STATE_SETTINGS.items():
            stack.enter_context(overridden(spark, key, spark.conf.get(key, value)))
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def start_append_stream(
    df: DataFrame, table: ParquetTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. It must be the only writer."""
    writer = df.select(*table.schema.names).writeStream.partitionBy(*table.partition_by)
    writer = writer.format("parquet").option("path", table.path)
    return start(df.sparkSession, writer, checkpoint, interval)


def start_batches(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query in update mode. ``process_batch`` must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(df.sparkSession, writer, checkpoint, interval)


def with_key_totals(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Union a stream with its running per-key ``aggregates`` over all batches so far.

    The totals always include the row count ``seen``; a key is new if ``seen`` equals its count in
    the current batch. Unlike streaming deduplication, this pre-aggregates hot keys before the
    shuffle. Use ``split_totals`` to separate the rows from the totals.
    """
    totals = df.groupBy(*keys).agg(count("*").alias("seen"), *aggregates)
    return df.select(struct("*").alias("row")).unionByName(
        totals.select(struct("*").alias("total")), allowMissingColumns=True
    )


def split_totals(batch: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Split a ``with_key_totals`` micro-batch into its input rows and per-key totals."""
    batch = scratch.keep(batch)
    rows, totals = (
        batch.dropna(subset=name).select(f"{name}.*") for name in ("row", "total")
    )
    return rows, totals


class EventLog:
    """Stores selected ``columns`` of a stream's timestamped events for lookup by event time."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        schema = build_schema(
            [SILVER_EVENT_SCHEMA[name] for name in columns], second=LONG
        )
        self._table = VersionedTable(spark, path, schema, ["second", "event_id"])

    def write(
        self, batch_id: int, events: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert a batch of ``events`` and delete the ``removed`` event versions."""

        def with_epoch_seconds(df: DataFrame) -> DataFrame:
            return df.filter(has_event_time()).withColumn(
                "second", epoch_seconds("event_ts")
            )

        self._table.write(
            batch_id,
            with_epoch_seconds(events),
            None if removed is None else with_epoch_seconds(removed),
        )

    def read(
        self, periods: Collection[int], period_seconds: int, before: int | None = None
    ) -> DataFrame:
        """Return a superset of the events in ``periods``, including the ``second`` column."""
        in_periods = overlaps_periods("second", "second", periods, period_seconds)
        return self._table.read(before).filter(in_periods)
