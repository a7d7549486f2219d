"""Tests for sessionization by inactivity gap, session tables, partitioning and skew handling."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from footfall.functions.measures import count_of
from footfall.functions.times import add_seconds, time_literal
from footfall.operators.sessions import (
    build_keyed_session_facts,
    session_facts,
    sessionize,
)
from footfall.operators.slots import aggregate_session_totals
from footfall.operators.timelines import HOT_USER_MIN_EVENTS_SETTING, find_busy_users
from footfall.schemas import KEYED_SESSION_SCHEMA, SESSION_KEY
from footfall.sources import inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    get_executed_plan,
    make_dataframe,
    read_input,
    rows,
)

THREE_DAY_EVENTS = [
    make_event("ann", "03-01 00:00:00"),
    make_event("ann", "03-01 00:30:00", "click"),
    make_event("ann", "03-01 01:00:01", "purchase", "/cart"),
    make_event("bo", "03-01 23:50"),
    make_event("bo", "03-02 00:10", "add_to_cart", "/cart"),
    make_event("cy", "03-03 10:00", "click", None),
]


def traffic(spark, hot_user_offset_sql):
    """Build 90,000 events, a third from one hot user whose offset in seconds is a SQL expression."""
    row_id = col("id")
    is_hot_user = row_id % 3 == 0
    offset_seconds = when(is_hot_user, expr(hot_user_offset_sql)).otherwise(row_id)
    return spark.range(90_000).select(
        row_id.cast("string").alias("event_id"),
        when(is_hot_user, "kiosk")
        .otherwise((row_id % 1_000).cast("string"))
        .alias("user_id"),
        add_seconds(time_literal(date(2025, 3, 1)), offset_seconds).alias("event_ts"),
    )


def test_session_splits_only_when_gap_exceeds_30_minutes(spark):
    sessions_df = build_keyed_session_facts(
        make_dataframe(spark, THREE_DAY_EVENTS)
    ).select(*KEYED_SESSION_SCHEMA.names)
    assert rows(sessions_df) == [
        (
            "ann_1",
            "ann",
            at("03-01 00:00"),
            at("03-01 00:30"),
            2,
            1,
            0,
            1_800,
            date(2025, 3, 1),
        ),
        (
            "ann_2",
            "ann",
            at("03-01 01:00:01"),
            at("03-01 01:00:01"),
            1,
            1,
            1,
            0,
            date(2025, 3, 1),
        ),
        (
            "bo_1",
            "bo",
            at("03-01 23:50"),
            at("03-02 00:10"),
            2,
            2,
            0,
            1_200,
            date(2025, 3, 1),
        ),
        (
            "cy_1",
            "cy",
            at("03-03 10:00"),
            at("03-03 10:00"),
            1,
            0,
            0,
            0,
            date(2025, 3, 3),
        ),
    ]


def test_null_timestamp_events_form_separate_sessions_and_sort_first(spark):
    times_by_id = {"d": None, "c": None, "b": "03-01 10:00", "a": "03-01 10:10"}
    events_df = make_dataframe(
        spark,
        [
            make_event("ann", event_time, event_id=event_id)
            for event_id, event_time in times_by_id.items()
        ],
    )
    assert rows(
        sessionize(events_df).select("event_id", "session_num", "minutes_since_prev")
    ) == [
        ("a", 3, 10.0),
        ("b", 3, None),
        ("c", 1, None),
        ("d", 2, None),
    ]


@pytest.mark.parametrize("gap_seconds", [1, 59, 300, 1_799, 86_400])
def test_sort_based_and_slot_based_sessions_match_reference(
    spark, odd_dir, gap_seconds
):
    expected = [
        (
            session[0]["user_id"],
            session[0]["event_ts"],
            session[-1]["event_ts"],
            len(session),
        )
        for session in brute_force.sessions(read_input(odd_dir), gap_seconds)
    ]
    events_df = inputs.processed_events(spark, odd_dir)
    slot_sessions_df = aggregate_session_totals(
        events_df, gap_seconds, num_events=count_of()
    )
    for sessions_df in (session_facts(events_df, gap_seconds), slot_sessions_df):
        assert_same_rows(
            sessions_df.select(*SESSION_KEY, "session_end", "num_events"), expected
        )


@pytest.mark.parametrize("gap_seconds", [0, 86_401])
def test_rejects_out_of_range_inactivity_gap(spark, gap_seconds):
    with pytest.raises(ValueError, match="inactivity gap"):
        session_facts(make_dataframe(spark, THREE_DAY_EVENTS), gap_seconds)


def test_unskewed_sessions_use_one_shuffle_with_column_pruning(spark, medium_dir):
    plan = get_executed_plan(session_facts(inputs.processed_events(spark, medium_dir)))
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "event_id" not in plan and "session_id" not in plan
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan


@pytest.mark.parametrize(
    ("busy_second", "crowded"),
    [("id", False), ("0", True), ("NULL", True)],
    ids=["running clock", "stuck clock", "unreadable clock"],
)
@pytest.mark.usefixtures("several_partitions")
def test_hot_user_events_are_spread_across_partitions(
    spark, settings, busy_second, crowded
):
    settings(
        {"spark.sql.shuffle.partitions": "16", HOT_USER_MIN_EVENTS_SETTING: "1000"}
    )
    events_df = traffic(spark, busy_second)
    assert find_busy_users(events_df) == (["kiosk"], crowded)
    sessionized_events = (
        sessionize(events_df).withColumn("task", spark_partition_id()).toArrow()
    )
    assert len(sessionized_events) == 90_000
    assert max(Counter(sessionized_events["task"].to_pylist()).values()) < 9_000


def test_user_below_skew_thresholds_is_not_flagged_as_hot(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    assert find_busy_users(traffic(spark, "id")) == ([], False)
    settings(
        {"spark.sql.shuffle.partitions": "16", HOT_USER_MIN_EVENTS_SETTING: "60000"}
    )
    assert find_busy_users(traffic(spark, "id")) == ([], False)
