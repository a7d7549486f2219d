"""Exact percentiles of integer values, such as seconds, computed from a histogram.

Each group is aggregated to its distinct values before sorting, so its size is bounded by the value
range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.functions.numbers import sum_if
from footfall.operators.skew import so_far


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and value, including null, with ``frequency`` and ``extra_aggs``.

    ``known`` is the group's non-null count, and ``known_so_far`` is the cumulative non-null count
    up to this value.
    """
    group_window = Window.partitionBy(*keys)
    non_null_count = sum_if(col(value_col).isNotNull(), "frequency")
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"), *extra_aggs)
        .withColumn(
            "known_so_far", non_null_count.over(so_far(group_window.orderBy(value_col)))
        )
        .withColumn("known", non_null_count.over(group_window))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to its nearest-rank percentile, at rank ``ceil(percent * n / 100)``."""
    reaches_rank = col("known_so_far") * 100 >= col("known") * percent
    return F.min(when(reaches_rank, col(value_col)))
