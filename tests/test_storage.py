"""Tests for Parquet tables and the scratch directory."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from footfall import workspace
from footfall.schemas import LONG, build_schema
from footfall.sources.lake import ParquetTable, silver_table
from footfall.streaming.runtime import start_append_stream
from tests.support import (
    assert_same_rows,
    data_files,
    make_event,
    make_dataframe,
    find_rewritten_partitions,
)


@pytest.fixture
def events():
    return [
        make_event("ann", "03-01 10:00"),
        make_event("bo", "03-02 11:00"),
        make_event("cy", None),
    ]


@pytest.fixture
def silver(spark, tmp_path, events):
    table = silver_table(spark, str(tmp_path / "silver"))
    assert table.replace(make_dataframe(spark, events)) == 3
    return table


def test_missing_table_reads_as_empty_but_raises_when_required(spark, tmp_path):
    table = silver_table(spark, str(tmp_path / "missing"))
    assert table.read().dtypes == make_dataframe(spark, []).dtypes
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        table.require()


def test_read_days_lists_only_requested_partitions(spark, silver, events):
    days_df = silver.read_days([date(2025, 3, 2), date(2025, 3, 9)])
    assert_same_rows(days_df, make_dataframe(spark, [events[1]]))
    assert len(days_df.inputFiles()) == 1


def test_write_partitions_preserves_other_partitions_and_spark_conf(
    spark, silver, events
):
    files = data_files(silver.path)
    conf = spark.conf.getAll
    new_event = make_event("di", "03-01 10:30")
    silver.write_partitions(make_dataframe(spark, [new_event]))
    assert_same_rows(silver.read(), make_dataframe(spark, [new_event, *events[1:]]))
    assert find_rewritten_partitions(silver.path, files) == {"dt=2025-03-01/hour=10"}
    assert spark.conf.getAll == conf


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    table = ParquetTable(
        spark, str(tmp_path), build_schema(id=LONG, key=LONG), ("key",)
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 50)
    table.replace(spark.range(90_000).withColumn("key", key))
    file_counts = Counter(Path(path).parent.name for path in data_files(tmp_path))
    assert file_counts.pop("key=-1") >= 4
    assert set(file_counts.values()) == {1}


def test_upsert_removes_moved_row_from_old_partition(spark, silver, events):
    files = data_files(silver.path)
    moved_event = make_event("cy", "03-02 11:30", event_id=events[2]["event_id"])
    silver.upsert(make_dataframe(spark, [moved_event]), ["event_id"])
    assert_same_rows(silver.read(), make_dataframe(spark, [*events[:2], moved_event]))
    assert "dt=2025-03-01/hour=10" not in find_rewritten_partitions(silver.path, files)


def test_append_ignores_temporary_files_from_killed_job(spark, silver, events):
    late_events = [make_event("di", "03-01 10:01")]
    orphaned_path = f"{silver.path}/_temporary/0/task_202503011000_0000_m_000000"
    silver_table(spark, orphaned_path).replace(make_dataframe(spark, late_events))
    silver.append(make_dataframe(spark, late_events))
    assert_same_rows(silver.read(), make_dataframe(spark, events + late_events))


def test_compaction_merges_only_partitions_with_many_small_files(spark, silver, events):
    for late_events in (
        [make_event("di", None), make_event("di", "03-01 10:01")],
        [make_event("ed", None)],
    ):
        silver.append(make_dataframe(spark, late_events))
        events += late_events
    assert len(data_files(silver.path)) == 6
    assert len(silver.compact(small_files=3)) == 1
    assert len(data_files(silver.path)) == 4
    assert_same_rows(silver.read(), make_dataframe(spark, events))
    assert silver.compact(small_files=3) == []


def test_streaming_sink_table_rejects_batch_writes(spark, tmp_path, silver, events):
    sink_table = silver_table(spark, str(tmp_path / "streamed"))
    stream_df = spark.readStream.schema(silver.schema).parquet(silver.path)
    start_append_stream(
        stream_df, sink_table, str(tmp_path / "state"), None
    ).awaitTermination()
    with pytest.raises(RuntimeError, match="written by a stream"):
        sink_table.write_partitions(make_dataframe(spark, events[:1]))
    assert_same_rows(sink_table.read(), make_dataframe(spark, events))


def test_scratch_data_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with workspace.Scratch(spark) as scratch:
        materialized_df, metrics = scratch.keep_measured(
            spark.range(5), total=F.sum("id")
        )
        scratch_dir = Path(scratch.path(""))
        assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert (materialized_df.count(), metrics) == (5, {"total": 10})
        assert data_files(scratch_dir)
    assert not scratch_dir.exists()


def test_get_run_folder_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.footfall.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_run_folder(spark)
