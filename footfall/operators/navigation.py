"""Navigation graph analytics: PageRank, click depth, purchase probability and removal effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    substr,
    when,
    zeroifnull,
)

from footfall.functions.events import is_event_type, event_position
from footfall.functions.measures import Measure, first_of
from footfall.functions.urls import section
from footfall.operators import graphs
from footfall.operators.markov import (
    compute_hitting_probabilities,
    compute_removal_probabilities,
)
from footfall.operators.pages import get_views_with_next_page
from footfall.operators.slots import aggregate_session_totals
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY
from footfall.workspace import materialize

# Start and absorbing states. Page and section states are prefixed to avoid colliding with these.
_START, _BOUGHT, _LEFT = "start", "bought", "left"
_STATE_PREFIX = "at "


def compute_page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the inbound transition count and PageRank of each viewed page."""
    pages, edges = _build_page_graph(events)
    inbound = edges.groupBy("node").agg(F.sum("weight").alias("in_moves"))
    ranked = graphs.page_rank(pages, edges, damping).join(inbound, "node", "left")
    return ranked.select(col("node").alias("page_url"), "in_moves", "score").fillna(
        0, "in_moves"
    )


def compute_click_depth(events: DataFrame, origin: str = "/home") -> DataFrame:
    """Return each viewed page's click depth from ``origin`` and its shortest-path predecessor."""
    pages, edges = _build_page_graph(events)
    depths = graphs.compute_shortest_distances(origin, edges)
    predecessor = F.min(struct("distance", "source"))["source"].alias("via_page")
    inbound_edges = graphs.with_source_values(
        edges.filter(col("node") != origin), depths
    )
    return (
        pages.join(depths, "node", "left")
        .join(inbound_edges.groupBy("node").agg(predecessor), "node", "left")
        .toDF("page_url", "depth", "via_page")
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute, for each page, the probability that a visitor on it goes on to purchase."""
    transitions = materialize(_count_path_transitions(events, col("page_url")))
    visits = transitions.groupBy("state").agg(F.sum("weight").alias("visits"))
    return visits.join(
        compute_hitting_probabilities(_BOUGHT, transitions), "state", "left"
    ).select(
        _decode_state("state").alias("page_url"),
        "visits",
        zeroifnull("chance").alias("purchase_probability"),
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Return the baseline purchase probability and the probability with each section removed.

    The start state has no inbound transitions, so removing it gives the baseline.
    """
    transitions = materialize(
        _count_path_transitions(events, section()).union(
            _count_start_transitions(events)
        )
    )
    probabilities = compute_removal_probabilities(_BOUGHT, transitions, _START)
    is_baseline = col("removed") == _START
    return probabilities.filter(~is_baseline).select(
        _decode_state("removed").alias("section"),
        probabilities.filter(is_baseline)
        .select("chance")
        .scalar()
        .alias("base_probability"),
        col("chance").alias("probability_without"),
    )


def _build_page_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all viewed pages and the edges between them, weighted by transition count."""
    endpoints = col("next_page").alias("node"), col("page_url").alias("source")
    edges = (
        get_views_with_next_page(events)
        .groupBy(*endpoints)
        .agg(count("*").alias("weight"))
    )
    edges = materialize(edges)
    return edges.select(col("source").alias("node")).distinct(), edges.dropna(
        subset="node"
    )


def _count_path_transitions(events: DataFrame, location: Column) -> DataFrame:
    """Count transitions to the next ``location`` or absorbing state, up to the first purchase."""
    no_purchase = col("goal").isNull()
    is_on_path = col("state").isNotNull() & (
        no_purchase | (event_position() < col("goal"))
    )

    def add_next_state(users: Timelines) -> DataFrame:
        path_views = users.with_session(goal=first_of("purchase")).filter(is_on_path)
        return users.with_next(path_views, SESSION_KEY, "state")

    state = when(is_event_type("page_view"), _encode_state(location))
    absorbing_state = when(no_purchase, _LEFT).otherwise(_BOUGHT)
    next_state = coalesce("next.state", absorbing_state).alias("next_state")
    transitions = apply_per_user(
        events.withColumn("state", state), add_next_state
    ).groupBy("state", next_state)
    return transitions.agg(count("*").alias("weight"))


def _count_start_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from the start state to each session's first section or absorbing state."""
    state = (
        when(is_event_type("purchase"), _BOUGHT)
        .otherwise(_encode_state(section()))
        .alias("state")
    )
    first_event = Measure(
        F.min, when(is_event_type("page_view", "purchase"), event_position(state))
    )
    next_state = coalesce("first.state", lit(_LEFT)).alias("next_state")
    sessions = aggregate_session_totals(events, first=first_event)
    return sessions.groupBy(lit(_START).alias("state"), next_state).count()


def _encode_state(location: Column) -> Column:
    return concat(lit(_STATE_PREFIX), location)


def _decode_state(state_col: str) -> Column:
    return substr(state_col, lit(len(_STATE_PREFIX) + 1))
