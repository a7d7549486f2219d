"""Tests for model accuracy on a time-based holdout and for data leakage from that holdout."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from footfall.models.recommendations import recommend
from footfall.queries import predictions
from footfall.schemas import FUNNEL_STAGES
from footfall.sources import inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    read_input,
    rows,
    make_visit,
    write_inputs,
)

CUTOFF_TIME = at("03-03 00:00")


@pytest.fixture(scope="module")
def large_events(large_dir):
    return read_input(large_dir)


@pytest.fixture(scope="module")
def other_future_dir(odd_dir, tmp_path_factory):
    """Write the edge-case events plus a traffic spike on a new product after all model cutoffs."""
    spike_events = [
        row
        for user in ("ann", "bo", "newcomer")
        for row in make_visit(
            user, "03-12 12:00", ["/home", "/product/99"] * 20, buys=True
        )
    ]
    events = read_input(odd_dir) + spike_events
    return write_inputs(
        tmp_path_factory.mktemp("other_future"), processed_events=events
    )


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    scored_pdf = predictions.session_conversion_model(spark, large_dir).toPandas()
    assert (
        brute_force.compute_roc_auc(
            scored_pdf.converted, scored_pdf.purchase_probability
        )
        >= 0.65
    )
    assert scored_pdf.purchase_probability.mean() == pytest.approx(
        scored_pdf.converted.mean(), abs=0.08
    )


def test_conversion_model_scores_every_eligible_session(spark, odd_dir, split_users):
    expected = []
    for session in brute_force.sessions(read_input(odd_dir)):
        first_event = session[0]
        event_types = [row["event_type"] for row in session]
        if (
            first_event["event_ts"] >= CUTOFF_TIME
            and len(event_types) >= 3
            and "purchase" not in event_types[:3]
        ):
            expected.append(
                (
                    first_event["user_id"],
                    first_event["event_ts"],
                    int("purchase" in event_types),
                )
            )
    scored_df = predictions.session_conversion_model(spark, odd_dir)
    assert_same_rows(scored_df.drop("purchase_probability"), expected)


def test_churn_model_meets_auc_threshold(spark, large_dir, large_events):
    scored_pdf = (
        predictions.user_churn_model(spark, large_dir).toPandas().set_index("user_id")
    )
    assert (
        brute_force.compute_roc_auc(scored_pdf.churned, scored_pdf.churn_probability)
        >= 0.68
    )

    def count_events_by_user(start, end):
        dated_events = [row for row in large_events if row["event_ts"]]
        return Counter(
            row["user_id"]
            for row in dated_events
            if at(start) <= row["event_ts"] < at(end)
        )

    recent_counts = count_events_by_user("02-17", "03-03")
    future_counts = count_events_by_user("03-03", "03-17")
    assert scored_pdf.recent_events.to_dict() == recent_counts
    assert scored_pdf.churned.to_dict() == {
        user: int(user not in future_counts) for user in recent_counts
    }


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, medium_dir):
    users_pdf = predictions.user_segments(spark, medium_dir).toPandas()
    features = np.log1p(users_pdf[["sessions", "avg_events", "avg_duration_seconds"]])
    features = features.assign(rate=users_pdf.conversion_rate)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == users_pdf.segment) >= 0.97
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.6 * (features.to_numpy() ** 2).sum()
    )


def split_user_products_at_cutoff(events):
    before, after = defaultdict(set), defaultdict(set)
    for row in events:
        if row["event_ts"] and (
            product := brute_force.extract_product(row["page_url"])
        ):
            (before if row["event_ts"] < CUTOFF_TIME else after)[row["user_id"]].add(
                product
            )
    return before, after


def get_validated_recommendations(spark, input_dir, seen_by_user):
    """Return recommendations by user, asserting they are complete, ranked and previously unseen."""
    recommendations_pdf = (
        predictions.product_recommendations(spark, input_dir)
        .toPandas()
        .sort_values("item_rank")
    )
    known_products = set().union(*seen_by_user.values())
    recommendations = dict.fromkeys(seen_by_user, frozenset())
    for user, user_pdf in recommendations_pdf.groupby("user_id"):
        assert list(user_pdf.item_rank) == list(range(1, len(user_pdf) + 1))
        assert user_pdf.score.is_monotonic_decreasing and user_pdf.product_id.is_unique
        recommendations[user] = set(user_pdf.product_id)
    for user, products in recommendations.items():
        assert products <= known_products - seen_by_user[user]
        assert len(products) == min(10, len(known_products - seen_by_user[user]))
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, large_dir, large_events):
    seen_by_user, holdout_by_user = split_user_products_at_cutoff(large_events)
    recommendations = get_validated_recommendations(spark, large_dir, seen_by_user)
    popular_products = [
        product
        for product, _ in Counter(itertools.chain(*seen_by_user.values())).most_common()
    ]

    def recommend_popular(user):
        return set(
            itertools.islice(
                (item for item in popular_products if item not in seen_by_user[user]),
                10,
            )
        )

    hits = sum(
        bool(recommendations[user] & holdout_by_user[user]) for user in seen_by_user
    )
    assert hits >= 1.15 * sum(
        bool(recommend_popular(user) & holdout_by_user[user]) for user in seen_by_user
    )


def test_recommendation_scores_match_exhaustive_neighbour_search(spark, medium_dir):
    history_by_user = defaultdict(list)
    transition_users = defaultdict(lambda: defaultdict(set))
    training_events = [
        row
        for row in read_input(medium_dir)
        if row["event_ts"] and row["event_ts"] < CUTOFF_TIME
    ]
    for row in sorted(
        training_events, key=lambda row: (row["event_ts"], row["event_id"])
    ):
        if product := brute_force.extract_product(row["page_url"]):
            history_by_user[row["user_id"]].append(product)
    for user, history in history_by_user.items():
        for source, target in [*pairwise(history), *pairwise(reversed(history))]:
            if source != target:
                transition_users[source][target].add(user)
    expected = []
    for user, history in history_by_user.items():
        scores = Counter()
        for product, interaction_count in Counter(history).items():
            smoothed_total = sum(map(len, transition_users[product].values())) + 20
            scores |= {
                neighbour: np.log1p(interaction_count) * len(users) / smoothed_total
                for neighbour, users in transition_users[product].items()
            }
        ranked_scores = sorted(
            (score for product, score in scores.items() if product not in history),
            reverse=True,
        )
        expected += [
            (user, rank, score) for rank, score in enumerate(ranked_scores[:2], 1)
        ]
    recommendations_df = recommend(
        inputs.processed_events(spark, medium_dir), CUTOFF_TIME, count=2
    )
    assert_same_rows(recommendations_df.where("score > 0").drop("product_id"), expected)


def test_recommends_available_products_from_small_catalogue(spark, odd_dir):
    assert any(
        get_validated_recommendations(
            spark, odd_dir, split_user_products_at_cutoff(read_input(odd_dir))[0]
        ).values()
    )


def test_next_page_model_doubles_most_frequent_baseline_accuracy(
    spark, large_dir, large_events
):
    sessions = brute_force.sessions(large_events)
    training_paths = [
        brute_force.get_viewed_locations(session)
        for session in sessions
        if session[-1]["event_ts"] < CUTOFF_TIME
    ]
    holdout_paths = [
        brute_force.get_viewed_locations(session)
        for session in sessions
        if session[0]["event_ts"] >= CUTOFF_TIME
    ]
    most_frequent_page = statistics.mode(
        page for pages in training_paths for page in pages[1:]
    )
    scored_pdf = predictions.next_page_model(spark, large_dir).toPandas()
    expected = Counter(
        transition for pages in holdout_paths for transition in pairwise(pages)
    )
    assert Counter(zip(scored_pdf.page_url, scored_pdf.next_page)) == expected
    assert set(scored_pdf.predicted_page) <= set(itertools.chain(*training_paths))
    assert sum(scored_pdf.next_page == scored_pdf.predicted_page) >= 2 * sum(
        scored_pdf.next_page == most_frequent_page
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir, large_events):
    timestamps = [row["event_ts"] for row in large_events if row["event_ts"]]
    hourly_counts = Counter(ts.replace(minute=0, second=0) for ts in timestamps)
    start = at("03-10")
    baseline = np.mean(
        [hourly_counts[start - timedelta(hours=lag + 1)] for lag in range(35 * 24)]
    )
    hours, actual, forecast = zip(
        *rows(predictions.hourly_traffic_forecast(spark, large_dir))
    )
    assert list(hours) == [start + timedelta(hours=offset) for offset in range(168)]
    assert list(actual) == [hourly_counts[hour] for hour in hours]
    assert (
        np.abs(np.subtract(actual, forecast)).mean()
        <= 0.7 * np.abs(actual - baseline).mean()
    )


def test_gap_mixture_recovers_true_parameters(spark, tmp_path):
    rng, events = random.Random(0), []
    for user in map(str, range(200)):
        event_time = at("03-01")
        for _ in range(51):
            mean, stddev = rng.choices([(4, 0.8), (11, 1.2)], [3, 1])[0]
            event_time += timedelta(seconds=round(rng.lognormvariate(mean, stddev)))
            events += [
                make_event(user, event_time),
                make_event(user, event_time),
                make_event(user, None),
            ]
    input_dir = write_inputs(tmp_path, processed_events=events)
    mixture_df = predictions.learned_session_gap(spark, input_dir)
    assert rows(mixture_df) == [
        pytest.approx(("between", 10_000, 0.25, 11, 1.2), abs=0.05),
        pytest.approx(("within", 10_000, 0.75, 4, 0.8), abs=0.05),
    ]


@pytest.mark.parametrize(
    ("pauses", "components"), [([5, 5], 0), ([5, 6], 2), ([9000, 9001], 2)]
)
def test_gap_mixture_requires_two_distinct_gap_lengths(
    spark, tmp_path, pauses, components
):
    events = [
        make_event("ann", at("03-01", n))
        for n in itertools.accumulate(pauses, initial=0)
    ]
    input_dir = write_inputs(tmp_path, processed_events=events)
    mixture_df = predictions.learned_session_gap(spark, input_dir)
    assert [row.stddev_log_seconds for row in mixture_df.collect()] == [
        0.1
    ] * components


def test_crawler_and_tracking_fault_have_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(0)
    events = make_visit("crawler", "03-01 10:00", ["/home"] * 500)
    events += [make_event("fault", "03-01 10:00", "purchase", None) for _ in range(5)]
    for user in map(str, range(200)):
        gaps = [rng.randint(10, 90) for _ in range(rng.randint(2, 9))]
        event_types = [
            "page_view",
            *rng.choices(FUNNEL_STAGES, [12, 4, 2, 1], k=len(gaps)),
        ]
        for offset_seconds, event_type in zip(itertools.accumulate(gaps), event_types):
            events.append(make_event(user, at("03-01", offset_seconds), event_type))
    input_dir = write_inputs(tmp_path, processed_events=events)
    scored_pdf = predictions.unusual_session_scores(spark, input_dir).toPandas()
    assert len(scored_pdf) == 202 and scored_pdf.unusual_score.min() >= 0
    assert set(scored_pdf.nlargest(2, "unusual_score").user_id) == {"crawler", "fault"}


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (predictions.session_conversion_model, []),
        (predictions.user_churn_model, ["churned"]),
        (predictions.product_recommendations, []),
        (predictions.next_page_model, []),
        (predictions.hourly_traffic_forecast, ["actual_events"]),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, odd_dir, other_future_dir, model, outcome
):
    original_rows = set(rows(model(spark, odd_dir).drop(*outcome)))
    assert original_rows and original_rows <= set(
        rows(model(spark, other_future_dir).drop(*outcome))
    )
