"""Tests for warehouse loads and data quality checks, using an embedded in-process database."""

import logging
import random
from contextlib import nullcontext
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from footfall.schemas import DAILY_METRICS_SCHEMA, FUNNEL_STAGES, KEYED_SESSION_SCHEMA
from footfall.sources.warehouse import SqlTable, Warehouse, create_scratch_warehouse
from tests.support import at, make_dataframe, rows


def session(user_id, start, num_events=1):
    start_ts = start and at(start)
    return {
        "derived_session_key": user_id,
        "user_id": user_id,
        "session_start": start_ts,
        "num_events": num_events,
        "dt": start_ts and start_ts.date(),
    }


def day(day_of_month, active_users=5, funnel_counts=(4, 3, 2, 1)):
    stages = {
        f"sessions_with_{stage}": count
        for stage, count in zip(FUNNEL_STAGES, funnel_counts)
    }
    return {
        "dt": date(2025, 3, day_of_month),
        "daily_active_users": active_users,
        **stages,
    }


@pytest.fixture(scope="module")
def database(spark):
    return create_scratch_warehouse(spark)


@pytest.fixture
def warehouse(database):
    return Warehouse(database.url, table_prefix=f"t{random.getrandbits(48)}_")


def test_duplicate_rows_from_task_retry_are_not_published(
    spark, warehouse, monkeypatch
):
    original_insert = SqlTable._insert
    insert_counts = iter([2, 1])

    def insert_with_duplicates(table, df, table_name):
        for _ in range(next(insert_counts)):
            original_insert(table, df, table_name)

    monkeypatch.setattr(SqlTable, "_insert", insert_with_duplicates)
    table = warehouse.fact_daily_metrics(spark)
    assert (
        table.replace(make_dataframe(spark, [day(1)], DAILY_METRICS_SCHEMA))
        == table.read().count()
        == 1
    )


def test_warehouse_repr_does_not_expose_password():
    # The URL and password are dummy test values.
    warehouse = Warehouse(
        "jdbc:postgresql://db.example/shop?password=made-up", "ann", "made-up"
    )
    assert "made-up" not in repr(warehouse)


def test_postgresql_load_batches_inserts_and_swaps_tables_in_one_transaction(
    spark, monkeypatch
):
    # The URL and credentials are dummy values, and the mock connection only records calls.
    warehouse = Warehouse("jdbc:postgresql://db.invalid/shop", "loader", "made-up")
    connection, save_options = MagicMock(), []
    monkeypatch.setattr(SqlTable, "_connection", lambda _: nullcontext(connection))
    monkeypatch.setattr(SqlTable, "_has_table", lambda _, name: name == "fact_sessions")
    monkeypatch.setattr(SqlTable, "query", lambda *_: spark.range(1, 2))
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: save_options.append(options)
    )
    sessions_df = make_dataframe(
        spark, [session("ann", "03-01 10:00")], KEYED_SESSION_SCHEMA
    )
    assert warehouse.fact_sessions(spark).replace(sessions_df, stored=True) == 1
    staging_table = save_options[0].pop("dbtable")
    assert save_options == [
        {
            "format": "jdbc",
            "mode": "append",
            "url": warehouse.url,
            "driver": "org.postgresql.Driver",
            "reWriteBatchedInserts": "true",
            "user": "loader",
            "password": "made-up",
            "batchsize": 10_000,
            "numPartitions": 8,
        }
    ]
    calls = [call for call in connection.mock_calls if call[0] != "createStatement"]
    assert [call.args or call[0] for call in calls] == [
        ("DROP TABLE fact_sessions",),
        (f"ALTER TABLE {staging_table} RENAME TO fact_sessions",),
        "commit",
    ]
