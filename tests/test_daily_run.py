"""Tests for the daily pipeline, restarts, backfills and the CLI."""

from datetime import date

import pytest

from footfall import cli
from footfall.plans.incremental import run_initial_load
from footfall.schemas import DELIVERY_SCHEMA
from footfall.sources.lake import gold_tables, silver_table
from footfall.streaming.session_log import SessionLog
from tests.support import at, data_files, make_event, make_dataframe, rows, make_visit


@pytest.fixture
def command(spark, monkeypatch):
    """Return a CLI runner that reuses the test SparkContext, which must outlive each command."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark.newSession())
    monkeypatch.setattr(cli.workspace, "release", lambda _: None)

    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([*args, *flags])

    return run_cli


@pytest.fixture
def zones(tmp_path):
    return {name: str(tmp_path / name) for name in ("bronze", "silver", "gold")}


def test_sessionize_job_logs_summary_and_is_idempotent(spark, zones, command, caplog):
    events_df = make_dataframe(
        spark,
        make_visit("ann", "03-01 10:00", ["/home", "/cart"]) + [make_event("bo", None)],
    )
    silver_table(spark, zones["silver"]).replace(events_df)
    gold = gold_tables(spark, zones["gold"])
    for _ in range(2):
        assert command("sessionize", silver=zones["silver"], gold=zones["gold"]) == 0
        assert (gold.sessions.read().count(), gold.daily_metrics.read().count()) == (
            2,
            4,
        )
    assert "derived 2 sessions from 3 events" in caplog.text
    assert "2025-03-01" in caplog.text


def test_validate_silver_logs_failed_checks_and_dates(spark, zones, command, caplog):
    valid_event = make_event("ann", "03-01 10:00")
    silver = silver_table(spark, zones["silver"])
    silver.replace(make_dataframe(spark, [valid_event, make_event("bo", None)]))
    assert command("validate-silver", silver=silver.path) == 0
    silver.replace(
        make_dataframe(
            spark,
            [valid_event, valid_event, make_event("bo", "03-02 10:00", hour="11")],
        )
    )
    assert command("validate-silver", silver=silver.path) == 1
    expected = "duplicate_event_ids: 1 violation(s); wrong_partition: 1 violation(s) on 2025-03-02"
    assert expected in caplog.text


def test_query_command_writes_result_to_output_dir(spark, odd_dir, tmp_path, command):
    assert (
        command(
            "query", "warehouse_quality_gate", tables=odd_dir, output=tmp_path / "out"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
