"""Replay a stored table through a streaming job, to reprocess history or test a change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import time_literal
from footfall.workspace import Scratch

NUM_REPLAY_BATCHES = 3

# Starts one or more queries, given an input stream, the job's tables and a checkpoint directory.
StreamingJob = Callable[..., StreamingQuery | Sequence[StreamingQuery]]


def in_instalments(
    df: DataFrame, time_column: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into time-ordered batches of similar size. Null timestamps go in the first."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(time_column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    timestamp, batches = col(time_column), []
    for boundary in sorted(set(boundaries or [])):
        batches.append(
            df.filter(timestamp.isNull() | (timestamp < time_literal(boundary)))
        )
        df = df.filter(timestamp >= time_literal(boundary))
    return [*batches, df]


def replay(batches: Sequence[DataFrame], job: StreamingJob, *tables) -> None:
    """Feed ``batches`` to a job as a stream of Parquet files.

    The job starts after each batch is written and stops once it has caught up, so every batch
    after the first is processed by a query that resumes from its checkpoint.
    """
    spark = batches[0].sparkSession
    with Scratch(spark) as scratch:
        source_path = scratch.path("inbox")
        for batch in batches:
            batch.write.parquet(source_path, mode="append")
            stream_df = spark.readStream.schema(batch.schema).parquet(source_path)
            await_all(job(stream_df, *tables, scratch.path("checkpoint")))


def await_all(query_or_queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and raise its error."""
    active_queries = queries = (
        [query_or_queries]
        if isinstance(query_or_queries, StreamingQuery)
        else query_or_queries
    )
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
