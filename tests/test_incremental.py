"""Tests that incremental jobs match a full recompute and avoid unnecessary rewrites."""

from datetime import date, datetime
from uuid import uuid4

import pytest
from footfall.plans import incremental
from footfall.plans.merge import find_changes, find_user_deletions, merge_batch
from footfall.schemas import DELIVERY_SCHEMA
from footfall.sources import key_index
from footfall.sources.lake import incremental_gold_tables, silver_table
from footfall.workspace import Scratch
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    make_event,
    get_executed_plan,
    make_dataframe,
    rows,
)

STORED_EVENTS = [
    make_event("ann", "03-01 23:20"),
    make_event("ann", "03-02 00:10"),
    make_event("bo", "03-05 12:00", event_id="moves"),
    make_event("cy", "03-08 12:00", event_id="repeated"),
    make_event("cy", None),
]
SESSION_BRIDGING_EVENT = make_event("ann", "03-01 23:45", "purchase")
UPDATED_EVENT = make_event("bo", "03-03 12:00", event_id="moves")
BATCH_EVENTS = [
    SESSION_BRIDGING_EVENT,
    SESSION_BRIDGING_EVENT,
    UPDATED_EVENT,
    make_event("cy", "03-09 12:00", event_id="repeated"),
]
MERGED_EVENTS = [
    *STORED_EVENTS[:2],
    SESSION_BRIDGING_EVENT,
    UPDATED_EVENT,
    *STORED_EVENTS[3:],
]


@pytest.fixture
def tables(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path / "silver"))
    gold = incremental_gold_tables(spark, str(tmp_path / "gold"))
    silver.replace(make_dataframe(spark, STORED_EVENTS))
    incremental.run_initial_load(silver.read(), *gold)
    return silver, *gold


def test_late_event_is_appended_without_rewriting_files(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    late_event = make_event("di", "03-01 23:21")
    silver.replace(make_dataframe(spark, STORED_EVENTS))
    files_before = data_files(tmp_path)
    merge_batch(make_dataframe(spark, [late_event], DELIVERY_SCHEMA), silver)
    assert files_before < data_files(tmp_path)
    assert_same_rows(silver.read(), make_dataframe(spark, [*STORED_EVENTS, late_event]))


def test_merge_removes_cross_partition_duplicate_left_by_failed_merge(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    silver.replace(make_dataframe(spark, [*STORED_EVENTS, UPDATED_EVENT]))
    merge_batch(make_dataframe(spark, BATCH_EVENTS, DELIVERY_SCHEMA), silver)
    assert_same_rows(silver.read(), make_dataframe(spark, MERGED_EVENTS))


@pytest.mark.parametrize(("broadcast_limit", "shuffled"), [("4k", False), ("-1", True)])
def test_erasure_shuffles_silver_only_when_users_cannot_be_broadcast(
    spark, tmp_path, settings, broadcast_limit, shuffled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    crawler_events = [
        make_event("crawler", at("03-01", n), event_id=str(uuid4()))
        for n in range(3_000)
    ]
    silver = silver_table(spark, str(tmp_path))
    silver.replace(make_dataframe(spark, STORED_EVENTS + crawler_events))
    changes = find_user_deletions(
        make_dataframe(spark, crawler_events), silver, Scratch(spark)
    )
    plan = get_executed_plan(changes.read_days([date(2025, 3, 1)]))
    assert ("Exchange hashpartitioning" in plan) == shuffled
    changes.commit()
    assert_same_rows(silver.read(), make_dataframe(spark, STORED_EVENTS))


def test_large_batch_with_few_updates_does_not_shuffle_silver(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    new_events = [
        make_event("di", at("03-05", n), event_id=str(uuid4())) for n in range(3_000)
    ]
    silver = silver_table(spark, str(tmp_path))
    silver.replace(make_dataframe(spark, STORED_EVENTS))
    batch_df = make_dataframe(spark, [*new_events, UPDATED_EVENT])
    merged_df = find_changes(batch_df, silver, Scratch(spark)).read_days(
        [date(2025, 3, 5)]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(merged_df)
    assert_same_rows(merged_df, batch_df)


def test_key_index_finds_old_and_new_ids_without_shuffling_index(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(key_index, "_ADDITIONS_BEFORE_REBUILD", 2)
    silver = silver_table(spark, str(tmp_path / "it's silver"))
    old_event = make_event("di", datetime(2001, 1, 1))
    index = key_index.KeyIndex(silver, ["event_id"])
    lookup_df = make_dataframe(
        spark, [old_event, SESSION_BRIDGING_EVENT, STORED_EVENTS[-1]]
    )
    partitions_per_lookup = []
    for batch in (
        [old_event, *STORED_EVENTS[:-1]],
        [SESSION_BRIDGING_EVENT],
        STORED_EVENTS[-1:],
    ):
        silver.append(make_dataframe(spark, batch))
        partitions_per_lookup.append(index.partitions_holding(lookup_df))
    assert [len(partitions) for partitions in partitions_per_lookup] == [1, 2, 3]
    assert partitions_per_lookup[-1] == silver.partitions_holding(
        lookup_df, ["event_id"]
    )
    with index.matches(lookup_df) as matches_df:
        plan = get_executed_plan(matches_df)
    assert plan.count("FileScan") == plan.count("Bucketed: true") == 1
    assert plan.count("Exchange hashpartitioning(digest") == 1
