"""Tests that compare iterative and combinatorial algorithms with reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from footfall.operators import co_views, graphs, paths
from footfall.operators.co_views import co_viewed_products
from footfall.operators.markov import (
    compute_hitting_probabilities,
    compute_removal_probabilities,
)
from footfall.queries import commerce, navigation
from footfall.schemas import LONG, STRING, build_schema
from footfall.sources import inputs
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    read_input,
    rows,
    make_visit,
    write_inputs,
)

LINK_SCHEMA = build_schema(source=STRING, node=STRING, weight=LONG)


def make_links_df(spark, edges):
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    return make_dataframe(
        spark,
        [dict(zip(LINK_SCHEMA.names, edge)) for edge in weighted_edges],
        LINK_SCHEMA,
    )


def test_page_rank_is_within_tolerance(spark, odd_dir):
    session_pages = [
        brute_force.get_viewed_locations(session)
        for session in brute_force.sessions(read_input(odd_dir))
    ]
    edges = [edge for pages in session_pages for edge in pairwise(pages)]
    expected = brute_force.compute_page_ranks(
        list({page for pages in session_pages for page in pages}), edges
    )
    inbound_counts = Counter(page for _, page in edges)
    assert rows(navigation.page_rank(spark, odd_dir)) == [
        (page, inbound_counts[page], pytest.approx(score, rel=1e-3))
        for page, score in sorted(expected.items())
    ]


def test_page_rank_handles_rank_sinks_and_dangling_and_isolated_nodes(spark):
    chain = [f"chain {i}" for i in range(30)]
    edges = [*pairwise([*chain, "trap", "trap"]), ("ping", "pong"), ("pong", "ping")]
    edges += [(page, target) for page in chain[:3] for target in ("ping", "dead end")]
    pages = [*chain, "trap", "ping", "pong", "dead end", "lone"]
    nodes_df = make_dataframe(
        spark, [{"node": page} for page in pages], build_schema(node=STRING)
    )
    scores = dict(rows(graphs.page_rank(nodes_df, make_links_df(spark, edges))))
    assert scores == pytest.approx(
        brute_force.compute_page_ranks(pages, edges), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("source", ["odd_dir", "medium_dir"])
def test_purchase_probabilities_are_within_tolerance(spark, request, source):
    input_dir = request.getfixturevalue(source)
    session_paths = [
        brute_force.build_session_path(session)
        for session in brute_force.sessions(read_input(input_dir))
    ]
    transitions = [
        transition for path in session_paths for transition in pairwise(path)
    ]
    expected = brute_force.compute_absorption_probabilities(transitions)
    assert rows(navigation.page_purchase_probability(spark, input_dir)) == [
        (page, visits, pytest.approx(expected[page], rel=1e-3))
        for page, visits in sorted(Counter(page for page, _ in transitions).items())
    ]


def test_hitting_probabilities_converge_on_long_chain_and_omit_zero_probability_states(
    spark,
):
    transitions = [
        *pairwise([*map(str, range(60)), "goal"]),
        ("30", "out"),
        ("45", "45"),
        ("50", "48"),
    ]
    transitions += [
        ("10", "lost"),
        ("lost", "more lost"),
        ("more lost", "lost"),
        ("lost", "out"),
    ]
    transitions_df = make_links_df(spark, transitions).toDF(
        "state", "next_state", "weight"
    )
    expected = brute_force.compute_absorption_probabilities(transitions, "goal")
    assert dict(
        rows(compute_hitting_probabilities("goal", transitions_df))
    ) == pytest.approx(
        {
            state: probability
            for state, probability in expected.items()
            if state.isdigit()
        },
        rel=1e-3,
    )


def test_high_weight_two_state_cycle_converges_with_and_without_removals(spark):
    exits = [(page, f"exit {n}") for page in ("ping", "pong") for n in range(5)]
    transitions = [
        ("start", "ping"),
        ("start", "exit 0"),
        ("pong", "goal"),
        ("exit 0", "goal"),
        *exits,
    ]
    transitions += [("ping", "pong"), ("pong", "ping")] * 10_000 + [
        (exit_state, "out") for _, exit_state in exits
    ]
    transitions_df = make_links_df(spark, transitions).toDF(
        "state", "next_state", "weight"
    )
    expected = brute_force.compute_absorption_probabilities(transitions, "goal")
    del expected["goal"], expected["out"]
    expected_nonzero = {
        state: probability for state, probability in expected.items() if probability > 0
    }
    assert dict(
        rows(compute_hitting_probabilities("goal", transitions_df))
    ) == pytest.approx(expected_nonzero, rel=1e-3)

    def compute_probability_without(removed_state):
        redirected = [
            (state, "out" if target == removed_state else target)
            for state, target in transitions
        ]
        return brute_force.compute_absorption_probabilities(redirected, "goal")["start"]

    assert dict(
        rows(compute_removal_probabilities("goal", transitions_df, "start"))
    ) == pytest.approx(
        {state: compute_probability_without(state) for state in expected}, rel=1e-3
    )


def test_removal_effects_match_reference_for_each_section(spark, odd_dir):
    session_paths = [
        [
            brute_force.START,
            *brute_force.build_session_path(session, brute_force.section_of),
        ]
        for session in brute_force.sessions(read_input(odd_dir))
    ]
    transitions = [
        transition for path in session_paths for transition in pairwise(path)
    ]

    def compute_probability_without(removed_section):
        remaining = [
            transition for transition in transitions if transition[0] != removed_section
        ]
        return pytest.approx(
            brute_force.compute_absorption_probabilities(remaining)[brute_force.START],
            rel=1e-3,
        )

    sections = sorted({section for path in session_paths for section in path[1:-1]})
    assert rows(navigation.section_removal_effects(spark, odd_dir)) == [
        (
            section,
            compute_probability_without(None),
            compute_probability_without(section),
        )
        for section in sections
    ]


def test_shortest_distances_have_no_depth_limit(spark):
    edges = [
        *pairwise(map(str, range(200))),
        ("20", "30"),
        ("199", "0"),
        ("island", "5"),
    ]
    expected = {str(page): page if page < 30 else page - 9 for page in range(200)}
    assert (
        dict(rows(graphs.compute_shortest_distances("0", make_links_df(spark, edges))))
        == expected
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = [f"{i:03d}" for i in random.Random(0).sample(range(100), 100)]
    edges_df = make_links_df(
        spark, [*pairwise(chain), ("x", "y"), ("y", "x"), ("z", "z")]
    )
    components_df = graphs.connected_components(
        edges_df.withColumnRenamed("source", "other")
    )
    assert_same_rows(
        components_df, [(node, "000") for node in chain] + [("x", "x"), ("y", "x")]
    )


@pytest.mark.parametrize("ordinary_size", [0, 8])
def test_co_views_are_exact_for_sessions_above_pair_enumeration_limit(
    spark, tmp_path, ordinary_size
):
    rng, events = random.Random(ordinary_size), []
    for i, size in enumerate([150, 120, 70, 40, 40, 12] + [2, 3, 5] * 15):
        products = rng.sample(range(150 if size > 5 else 25), size)
        events += make_visit(
            f"user {i}", "03-01 10:00", [f"/product/{n}" for n in products]
        )
    input_dir = write_inputs(tmp_path, processed_events=events)
    result_df = co_viewed_products(
        inputs.processed_events(spark, input_dir), 5, ordinary_size
    )
    assert_matches_sql(result_df, input_dir, commerce.CO_VIEWS_SQL)


def test_co_views_are_exact_when_crawlers_view_half_the_catalogue(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_views, "_CLASSES_PER_BLOCK", 100)
    rng, events = random.Random(0), []
    for i in range(70):
        pages = [f"/product/{n}" for n in rng.sample(range(500), 250 if i < 20 else 30)]
        events += make_visit(f"crawler {i}", "03-01 10:00", pages)
    input_dir = write_inputs(tmp_path, processed_events=events)
    result_df = co_viewed_products(
        inputs.processed_events(spark, input_dir), ordinary_size=20
    )
    assert_matches_sql(result_df, input_dir, commerce.CO_VIEWS_SQL)


def test_top_paths_include_paths_above_length_threshold(spark, medium_dir):
    result_df = paths.get_top_paths_to_purchase(
        inputs.processed_events(spark, medium_dir), usual_steps=3
    )
    assert_matches_sql(result_df, medium_dir, navigation.TOP_PATHS_SQL)


def test_pruning_long_sessions_preserves_frequent_sequences(spark, odd_dir):
    result_df = paths.mine_frequent_sequences(
        inputs.processed_events(spark, odd_dir), usual_views=3
    )
    assert_matches_sql(result_df, odd_dir, navigation.FREQUENT_SEQUENCES_SQL)
