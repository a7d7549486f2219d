"""Tests that compare sketch estimates and samples with exact results."""

import itertools
import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length

from footfall.functions.times import add_seconds, time_literal
from footfall.operators import sketches
from footfall.queries import estimates
from footfall.schemas import SESSION_KEY
from tests import brute_force
from tests.support import assert_same_rows, make_dataframe, read_input, rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def by_day(input_dir):
    events_by_day = defaultdict(list)
    for row in read_input(input_dir):
        if row["event_ts"]:
            events_by_day[row["event_ts"].date()].append(row)
    return dict(sorted(events_by_day.items()))


def distinct(events, column):
    return len({row[column] for row in events} - {None})


def test_daily_distinct_users_and_pages_are_within_tolerance(spark, folder):
    assert rows(estimates.approx_daily_active_users(spark, folder)) == [
        (
            day,
            len(events),
            approx_estimate(distinct(events, "user_id")),
            approx_estimate(distinct(events, "page_url")),
        )
        for day, events in by_day(folder).items()
    ]


def test_weekly_monthly_and_cumulative_active_users_are_within_tolerance(spark, folder):
    events_by_day = by_day(folder)

    def get_trailing_window(end_date, window_days):
        return [
            events
            for day, events in events_by_day.items()
            if 0 <= (end_date - day).days < window_days
        ]

    def get_expected_reach(end_date, window_days):
        return approx_estimate(
            distinct(
                itertools.chain(*get_trailing_window(end_date, window_days)), "user_id"
            )
        )

    assert rows(estimates.approx_rolling_active_users(spark, folder)) == [
        (
            day,
            len(get_trailing_window(day, 30)),
            get_expected_reach(day, 7),
            get_expected_reach(day, 30),
            get_expected_reach(day, math.inf),
        )
        for day in events_by_day
    ]


def test_sketch_is_compact_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).select(
        (col("id") % 400_000).cast("string").alias("user_id"),
        add_seconds(time_literal(date(2025, 3, 1)), floor(col("id") / 4)).alias(
            "event_ts"
        ),
    )
    daily_sketches_df = sketches.build_daily_user_sketches(events_df)
    assert daily_sketches_df.agg(F.max(length("users"))).first()[0] < 140_000
    reach_df = sketches.estimate_rolling_reach(daily_sketches_df).select(
        "dt", "approx_total_users"
    )
    assert [user_count for _, user_count in rows(reach_df)] == [
        approx_estimate(345_600),
        approx_estimate(400_000),
    ]


def test_gap_percentiles_are_within_rank_tolerance(spark, folder):
    gaps_by_type = defaultdict(list)
    for timeline in brute_force.timelines(read_input(folder)):
        for event, next_event in pairwise(timeline):
            gaps_by_type[event["event_type"]].append(
                brute_force.pause(event, next_event)
            )
    result = rows(estimates.approx_gap_percentiles(spark, folder))
    percentiles = 50, 75, 90, 95, 99
    assert [row[:2] for row in result] == list(
        itertools.product(sorted(gaps_by_type), percentiles)
    )
    for event_type, percentile, count, seconds in result:
        gaps = np.array(gaps_by_type[event_type])
        assert count == len(gaps) and seconds in gaps
        assert (
            100 * np.mean(gaps < seconds) - 0.5
            <= percentile
            <= 100 * np.mean(gaps <= seconds) + 0.5
        )


def test_finds_all_heavy_hitters_with_exact_counts(spark, folder):
    deliveries = read_input(folder, "raw_events")
    expected = []
    for column in ("user_id", "page_url", "event_id"):
        counts = Counter(row[column] for row in deliveries if row[column] is not None)
        total = counts.total()
        expected += [
            (column, value, total, n) for value, n in counts.items() if n * 500 >= total
        ]
    assert_same_rows(estimates.approx_heavy_hitters(spark, folder), expected)


def test_estimates_audience_overlap_for_every_category_pair(spark, folder):
    audiences = defaultdict(set)
    for row in read_input(folder):
        if match := re.match("/category/([^/?# ]+)", row["page_url"] or ""):
            audiences[match[1]].add(row["user_id"])
    assert rows(estimates.approx_audience_overlap(spark, folder)) == [
        (
            a,
            b,
            approx_estimate(len(audiences[a] | audiences[b])),
            approx_estimate(len(audiences[a] & audiences[b])),
        )
        for a, b in itertools.combinations(sorted(audiences), 2)
    ]


def test_sample_keeps_all_sessions_for_ten_percent_of_users(spark, medium_dir):
    first_events = [
        session[0] for session in brute_force.sessions(read_input(medium_dir))
    ]
    user_count = distinct(first_events, "user_id")
    sampled_users = {
        row.user_id
        for row in sketches.sample_users(make_dataframe(spark, first_events)).collect()
    }
    assert abs(len(sampled_users) - user_count / 10) <= 1.5 * math.sqrt(user_count)
    assert_same_rows(
        estimates.sampled_user_sessions(spark, medium_dir).select(*SESSION_KEY),
        [
            (row["user_id"], row["event_ts"])
            for row in first_events
            if row["user_id"] in sampled_users
        ],
    )
