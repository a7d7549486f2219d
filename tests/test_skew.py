"""Tests that the skew-handling operators match the equivalent plain window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    get,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    sqrt,
    when,
)

from footfall.operators import skew
from footfall.workspace import materialize
from tests.support import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("several_partitions")


@pytest.fixture
def lopsided(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 50)
    return spark.range(3_000).withColumn("key", key)


def test_row_numbers_are_consecutive_across_range_partitions(lopsided):
    expected_col = row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    numbered_df = skew.with_row_number(lopsided, "number", ["key"], [desc("id")])
    assert_same_rows(
        numbered_df.select("id", "number"), lopsided.select("id", expected_col)
    )


@pytest.mark.parametrize("look", [lag, lead])
def test_adjacent_rows_are_found_across_blocks(lopsided, look):
    blocks_df = lopsided.withColumn("block", floor(sqrt("id")))
    df = skew.with_adjacent_row(
        blocks_df, "other", look, ["id"], ["key"], "block", ["id"]
    )
    expected = look("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        df.select("id", col("other.id").alias("x")), lopsided.select("id", expected)
    )


@pytest.mark.parametrize(
    ("keys", "way"), [(20, "PushedFilters: [In(id"), (1_001, "LeftSemi")]
)
def test_filter_by_keys_chooses_pushdown_or_semi_join_by_key_count(
    spark, lopsided, keys, way
):
    filtered_df = skew.filter_by_keys(materialize(lopsided), spark.range(keys), "id")
    assert_same_rows(filtered_df, lopsided.filter(col("id") < keys))
    assert way in get_executed_plan(filtered_df)


def test_keys_from_large_table_are_joined_without_shuffle(spark, lopsided, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    keys_df = spark.range(100_000).filter(col("id") < 1_500)
    filtered_df = skew.filter_by_keys(lopsided, keys_df, "id")
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert_same_rows(filtered_df, lopsided.filter(col("id") < 1_500))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_count = get(lit([0, 1, 45_000]), col("id").cast("int"))
    repeated_df = skew.repeat_rows(spark.range(3), "copy", repeat_count)
    assert_same_rows(repeated_df, [(1, 1)] + [(2, i + 1) for i in range(45_000)])
    assert repeated_df.select(spark_partition_id()).distinct().count() >= 5


def test_with_group_totals_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    key = when(col("id") % 20 > 0, -1).otherwise(col("id"))
    skewed_df = spark.range(50_000).withColumn("key", key)
    joined_df = skew.with_group_totals(skewed_df, ["key"], n=F.sum("id"))
    assert "skew=true" in get_executed_plan(joined_df)
