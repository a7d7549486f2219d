"""Streams end with the same tables whatever the order of arrival, and survive being cut off."""

import logging
from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from footfall.operators.sessions import session_facts
from footfall.queries import sql, streams
from footfall.schemas import DELIVERY_SCHEMA, LONG, build_schema
from footfall.sources.lake import incremental_gold_tables
from footfall.streaming import (
    carts,
    clicks,
    counters,
    ingest,
    runtime,
    session_log,
    sessions,
    versions,
)
from footfall.streaming.replay import await_all, replay
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    make_dataframe,
    rows,
)

ORDER_INDEPENDENT_STREAMS = {
    streams.stream_sessions: streams.DATED_SESSIONS_SQL,
    streams.stream_raw_to_sessions: streams.ON_TIME_SESSIONS_SQL,
    streams.stream_daily_metrics: streams.DATED_DAILY_METRICS_SQL,
    streams.stream_traffic_windows: streams.TRAFFIC_WINDOWS_SQL,
    streams.stream_abandoned_cart_alerts: streams.CART_ALERTS_SQL,
    streams.stream_click_to_purchase: streams.ATTRIBUTED_PURCHASES_SQL,
    streams.stream_user_state: streams.USER_STATE_SQL,
    streams.stream_ingest_alerts: streams.HOURLY_QUALITY_SQL,
}


@pytest.mark.parametrize(
    "query", list(ORDER_INDEPENDENT_STREAMS), ids=lambda query: query.__name__
)
def test_any_order_of_arrival_and_a_repeated_batch(spark, odd_dir, monkeypatch, query):
    crashes = [OSError("a crash made up for the test")]

    def at_random(table, _):
        half = pmod(xxhash64(*table.columns), lit(2))
        return [table.filter(half == 0), table.filter(half == 1)]

    def start_crashing(stream, handle, *arguments):
        def handle_and_crash(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1 and crashes:
                raise crashes.pop()

        return runtime.start_batches(stream, handle_and_crash, *arguments)

    def replay_with_restart(instalments, job, *tables):
        def restarted(*arguments):
            with suppress(StreamingQueryException):
                await_all(job(*arguments))
            return job(*arguments)

        replay(instalments, restarted, *tables)

    monkeypatch.setattr(streams, "in_instalments", at_random)
    monkeypatch.setattr(streams, "replay", replay_with_restart)
    for module in (carts, clicks, counters, ingest, sessions):
        monkeypatch.setattr(module, "start_batches", start_crashing)
    assert_matches_sql(query(spark, odd_dir), odd_dir, ORDER_INDEPENDENT_STREAMS[query])
    assert not crashes


def test_silver_gets_one_whole_valid_copy_of_every_event(spark, odd_dir):
    statement = f"SELECT *, {sql.PARTITION_COLUMNS} FROM {sql.select_valid_deliveries(sql.LANDED_EVENTS)}"
    _, copies = query_duckdb(odd_dir, statement)
    silver = rows(streams.stream_bronze_to_silver(spark, odd_dir))
    assert [row[0] for row in silver] == sorted({copy[0] for copy in copies})
    assert set(silver) <= set(copies)


def test_an_alert_is_stored_once_and_withdrawn_by_a_late_purchase(spark, tmp_path):
    adds = [make_event(user, "03-01 10:00", "add_to_cart") for user in ("ann", "bo")]
    arrivals = [
        adds,
        [make_event("cy", "03-01 10:31")],
        [make_event("bo", "03-01 10:30", "purchase")],
    ]
    alerts = carts.CartAlerts(spark, str(tmp_path))
    stored = []

    def job(*arguments):
        await_all(alerts.start(*arguments))
        stored.append(
            [
                [row[1] for row in rows(t.read())]
                for t in (alerts.pending, alerts.raised)
            ]
        )
        return []

    replay([make_dataframe(spark, arrived) for arrived in arrivals], job)
    assert stored == [[["ann", "bo"], []], [[], ["ann", "bo"]], [[], ["ann"]]]


def test_a_pending_alert_gives_way_to_the_next_addition(spark, tmp_path):
    times = ["03-01 23:31", "03-01 23:59", "03-02 00:29"]
    alerts = carts.CartAlerts(spark, str(tmp_path))
    replay(
        [
            make_dataframe(spark, [make_event("ann", time, "add_to_cart")])
            for time in times
        ],
        alerts.start,
    )
    assert alerts.standing().isEmpty()
    for _ in range(2):
        alerts.flush()
    assert rows(alerts.raised.read().select("alert_ts")) == [(at("03-02 00:59"),)]


def test_a_fast_clock_closes_no_session_and_a_late_event_is_kept_apart(spark, tmp_path):
    def crowd(time):
        return [make_event(user, time) for user in ("ann", "bo", "cy")]

    fast = make_event("fast", "03-09 10:00")
    late = make_event("di", "03-01 08:00")
    arrivals = [
        crowd("03-01 10:00"),
        [fast],
        crowd("03-01 10:20") + crowd("03-01 14:00") * 2,
        [late],
    ]
    feed = sessions.FinishedSessions(spark, str(tmp_path))
    replay([make_dataframe(spark, arrived) for arrived in arrivals], feed.start)
    before_flush = feed.finished.read().select("session_end", "num_events")
    assert rows(before_flush) == [(at("03-01 10:20"), 2)] * 3
    for _ in range(2):
        feed.flush()
    finished = feed.finished.read().drop("batch")
    timely = make_dataframe(
        spark, [row for arrived in arrivals[:-1] for row in arrived]
    )
    assert_same_rows(finished, session_facts(timely).select(*finished.columns))
    assert rows(feed.late.read().select("event_id")) == [(late["event_id"],)]


def test_a_batch_writes_only_the_sessions_that_it_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session_log, "_PAGES_PER_PART", 10)
    morning = [make_event(f"user {n}", at("03-01 01:00", 60 * n)) for n in range(500)]
    morning += [
        make_event("kiosk", at("03-01 01:00", 600 * n), page=f"/{n % 40}")
        for n in range(66)
    ]
    noon = [make_event("kiosk", "03-01 12:00", page=page) for page in ("/1", "/new")]
    log = session_log.SessionLog(spark, str(tmp_path / "sessions"))
    daily = incremental_gold_tables(spark, str(tmp_path)).daily_metrics
    job = partial(sessions.start_sessions, daily=daily)
    replay([make_dataframe(spark, morning), make_dataframe(spark, noon)], job, log)
    assert_same_rows(log.read(), session_facts(make_dataframe(spark, morning + noon)))
    assert rows(daily.read().select("daily_active_users", "total_sessions")) == [
        (501, 501)
    ]
    written = spark.read.parquet(f"{log.table.path}/run-0-2")
    assert rows(written.select("user_id").distinct()) == [("kiosk",)]


def test_a_lookup_by_time_skips_the_files_of_other_batches(spark, tmp_path):
    table = versions.VersionedTable(spark, str(tmp_path), build_schema(id=LONG), ["id"])
    for batch_id in range(4):
        table.write(
            batch_id, spark.range(1_000 * batch_id, 1_000 * (batch_id + 1), 1, 1)
        )
    found = table.read().filter(versions.overlaps_periods("id", "id", [305], 10))
    assert len(found.collect()) == 10
    node = found._jdf.queryExecution().executedPlan().executedPlan()
    while not node.nodeName().startswith("Scan"):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    assert node.metrics().apply("numOutputRows").value() == 1_000


def test_versions_are_merged_into_a_few_reused_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_BASE", 3)
    schema = build_schema(key=LONG, value=LONG)
    expected = {}
    table = versions.VersionedTable(spark, str(tmp_path), schema, ["key"])
    for batch_id in range(13):
        before, changed, deleted = dict(expected), batch_id % 5, batch_id * 3 % 7
        expected.pop(deleted, None)
        expected[changed] = batch_id
        batch = [
            make_dataframe(spark, [{"key": key, "value": batch_id}], schema)
            for key in (changed, deleted)
        ]
        for _ in range(2):
            table.write(batch_id, *batch)
        assert [dict(rows(table.read(n))) for n in (batch_id, None)] == [
            before,
            expected,
        ]
    assert len(list(tmp_path.iterdir())) == 5
    with pytest.raises(RuntimeError, match="cannot take batch 0"):
        table.write(0, *batch)


def test_an_hour_with_too_many_invalid_deliveries_is_logged(spark, tmp_path, caplog):
    def hour(start, valid, invalid):
        return [make_event("ann", start)] * valid + [make_event(None, start)] * invalid

    landed = (
        hour("03-01 10:00", 18, 2)
        + hour("03-01 11:00", 17, 3)
        + hour("03-01 12:00", 0, 19)
    )
    table = ingest.hourly_quality_table(spark, str(tmp_path))
    replay(
        [make_dataframe(spark, landed, DELIVERY_SCHEMA)],
        ingest.start_quality_watch,
        table,
    )
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert warnings == [
        "in the hour from 2025-03-01 11:00:00, 3 of 20 deliveries are invalid"
    ]
