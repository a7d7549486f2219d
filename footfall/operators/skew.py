"""Skew-tolerant join and window helpers that preserve parallelism on hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from footfall.workspace import materialize

_COPIES_PER_CHUNK = 10_000
_MAX_IN_LIST_KEYS = 1_000


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative window frame that includes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a cumulative window frame that excludes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys, before or after
    the join, prevents that. An extra derived join key gives the join its own partitioning.
    """
    key_hash = F.hash(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``keys_df``.

    Small key sets use an IN filter, which avoids a shuffle and enables data skipping in files
    sorted by the key. Larger sets use a semi join. The keys are materialized first, so they are
    computed once and ``df`` is shuffled only if they are actually too large to broadcast.
    """
    keys = materialize(keys_df.select(key).dropna().distinct())
    key_values = [row[key] for row in keys.take(_MAX_IN_LIST_KEYS + 1)]
    if len(key_values) > _MAX_IN_LIST_KEYS:
        return skew_join(df, keys, [key], "left_semi")
    return df.filter(col(key).isin(key_values))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without sending a whole group to one task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return skew_join(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def with_adjacent_row(
    df: DataFrame,
    output_col: str,
    offset_fn: Callable[[Column], Column],
    columns: Sequence[str],
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a struct of ``columns`` from the next (``F.lead``) or previous (``F.lag``) row.

    Equivalent to a window partitioned by ``keys``. Each key's rows are split by ``block_col`` into
    blocks, which must be contiguous ranges of ``order_by``. Most adjacent rows are resolved within
    a block; only the first and last row of each block share a partition with other blocks.
    """
    adjacent = offset_fn(struct(*columns))
    block_window = Window.partitionBy(*keys, block_col).orderBy(*order_by)
    is_interior = lag(lit(True)).over(block_window) & lead(lit(True)).over(block_window)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    return (
        df.withColumns(
            {
                output_col: adjacent.over(block_window),
                "_lane": when(is_interior, col(block_col)),
            }
        )
        .withColumn(output_col, coalesce(output_col, adjacent.over(boundary_window)))
        .drop("_lane")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number within each non-null key, scaling to groups of any size.

    Rows are range-partitioned evenly and materialized so that retries see the same boundaries.
    Each range is numbered independently, then offset by the row count of the preceding ranges.
    """
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged = materialize(ranged)
    range_keys = [*keys, "_range"]
    preceding_count = F.sum("count").over(
        earlier(Window.partitionBy(*keys).orderBy("_range"))
    )
    offsets = (
        ranged.groupBy(*range_keys)
        .count()
        .select(*range_keys, preceding_count.alias("_offset"))
    )
    row_num = row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by))
    numbered = ranged.join(offsets, range_keys).withColumn(
        output_col, zeroifnull("_offset") + row_num
    )
    return numbered.drop("_range", "_offset")


def top_n_per_group(
    df: DataFrame,
    rank_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so even large groups shuffle few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def repeat_rows(df: DataFrame, index_col: str, num_copies: Column) -> DataFrame:
    """Replicate each row with a 1-based ``index_col``, spreading large expansions across tasks."""
    chunk_start = col("_first")
    total = col("_times")
    # Constant folding runs before the filter below, so the stop value must be valid for any count.
    chunk_starts = sequence(lit(1), greatest(total, lit(1)), lit(_COPIES_PER_CHUNK))
    chunks = (
        df.withColumn("_times", num_copies.cast("long"))
        .filter(total > 0)
        .withColumn("_first", explode(chunk_starts))
        # Set the partition count explicitly, or AQE would coalesce these small partitions.
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    indices = sequence(chunk_start, least(chunk_start + _COPIES_PER_CHUNK - 1, total))
    return chunks.withColumn(index_col, explode(indices)).drop("_first", "_times")
