"""Absorption probabilities for a target state in a Markov chain of any size.

``transitions`` has the columns ``state``, ``next_state`` and ``weight``. A state with no outgoing
transitions is absorbing, and every state must be able to reach an absorbing state.

Each iteration tracks, per state, the probability mass absorbed at the target (``won``) and the mass
not yet absorbed (``open``). The true probability lies between ``won`` and their sum, so the
relative ``tolerance`` is guaranteed. When convergence is slow, chains and two-node cycles are
shortcut.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_sort,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    size,
    when,
)

from footfall.operators.graphs import (
    LOW_IN_DEGREE_THRESHOLD,
    ITERATIONS_PER_JOB,
    with_source_values,
)
from footfall.operators.skew import (
    repeat_rows,
    skew_join,
    with_group_totals,
    with_row_number,
)
from footfall.workspace import Scratch, Snapshots, materialize

TOLERANCE = 9e-4

_MAX_JOBS = 1_000


def compute_hitting_probabilities(
    target: str, transitions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each ``state``'s probability of reaching ``target`` as ``chance``, omitting zeros."""
    scenarios = _get_states(target, transitions).withColumn(
        "removed", lit(None).cast("string")
    )
    return _settle(target, transitions, scenarios, lit(True), tolerance).select(
        "state", "chance"
    )


def compute_removal_probabilities(
    target: str, transitions: DataFrame, start: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the probability (``chance``) of reaching ``target`` from ``start`` per removed state.

    Entering the ``removed`` state ends the walk.
    """
    states = _get_states(target, transitions)
    removals = with_row_number(
        states.filter(col("node") != target), "number", [], ["node"]
    )
    removals = materialize(removals.withColumnRenamed("node", "removed"))
    scenarios = (
        repeat_rows(states, "number", lit(removals.count()))
        .join(removals, "number")
        .drop("number")
    )
    probabilities = _settle(
        target, transitions, scenarios, col("node") == start, tolerance
    )
    return (
        removals.join(probabilities, "removed", "left")
        .select("removed", "chance")
        .fillna(0.0)
    )


def _get_states(target: str, transitions: DataFrame) -> DataFrame:
    return transitions.select(
        explode(array("state", lit(target))).alias("node")
    ).distinct()


def _settle(
    target: str,
    transitions: DataFrame,
    scenarios: DataFrame,
    is_requested: Column,
    tolerance: float,
) -> DataFrame:
    """Iterate until the requested scenarios converge and return their nonzero probabilities.

    A scenario is a ``node`` and a ``removed`` state. All scenarios share one edge table; the
    removed state is tracked only in the values.
    """
    spark = transitions.sparkSession
    is_target = col("node") == target
    reaches_target = col("won") > 0
    is_unconverged = is_requested & (col("open") > tolerance * col("won"))
    progress_aggs = {"open": F.sum("open"), "winners": count_if(reaches_target)}
    initial_values = {
        "won": is_target.cast("double"),
        "open": (~is_target).cast("double"),
    }
    snapshots = Snapshots(spark)
    with Scratch(spark) as scratch:
        values, prev_metrics = scratch.keep_measured(
            scenarios.withColumns(initial_values),
            removals=count("removed"),
            **progress_aggs,
        )
        target_values = values.filter(is_target)
        has_removals = prev_metrics["removals"] > 0
        edges = transitions.select(
            "state", "next_state", "weight", array().cast("array<string>")
        )
        edges = scratch.keep(
            _normalize_weights(edges.toDF("node", "source", "weight", "via"))
        )
        for _ in range(_MAX_JOBS):
            for _ in range(ITERATIONS_PER_JOB):
                values = _run_iteration(edges, values).unionByName(target_values)
            values, metrics = snapshots.advance(
                values,
                unsettled=count_if(is_unconverged),
                unsettled_winners=count_if(is_unconverged & reaches_target),
                **progress_aggs,
            )
            remaining = metrics["unsettled"]
            if metrics["winners"] == prev_metrics["winners"]:
                # No new state reached the target, so it is unreachable from the rest.
                values, remaining = (
                    values.filter(reaches_target),
                    metrics["unsettled_winners"],
                )
            if not remaining:
                probability = least(col("won") / (1 - col("open")), lit(1.0))
                results = values.filter(is_requested & reaches_target & ~is_target)
                return results.select("node", "removed", probability).toDF(
                    "state", "removed", "chance"
                )
            if metrics["open"] > prev_metrics["open"] / 2:
                edges = scratch.keep(
                    _normalize_weights(_shortcut_edges(edges, has_removals))
                )
            prev_metrics = metrics
    raise RuntimeError(f"{remaining} states have not settled after {_MAX_JOBS} jobs")


def _run_iteration(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Propagate the values by one transition, resolving self-loops in closed form."""
    is_blocked = array_contains(array_append("via", col("source")), col("removed"))
    is_self_loop = col("node") == col("source")
    exit_probability = 1 - F.sum(when(is_self_loop, col("weight")).otherwise(0.0))
    exit_weight = when(is_self_loop, 0.0).otherwise(col("weight"))
    return (
        with_source_values(edges, values)
        .filter(~is_blocked.eqNullSafe(True))
        .groupBy("node", "removed")
        .agg(
            *[
                (F.sum(exit_weight * col(name)) / exit_probability).alias(name)
                for name in ("won", "open")
            ]
        )
    )


def _shortcut_edges(edges: DataFrame, track_skipped: bool) -> DataFrame:
    """Replace edges with those of their source, where that cannot blow up the edge count.

    This applies if both endpoints have low degree, as along a crawler's path, or if two nodes
    mostly transition to each other. With ``track_skipped``, ``via`` lists the bypassed states.
    """
    edges = with_group_totals(
        edges, ["node"], narrow=count("*") <= LOW_IN_DEGREE_THRESHOLD
    )
    dominant_edges = edges.filter(col("weight") > 0.5).select(
        "source", "node", lit(True)
    )
    can_shortcut = (col("node") != col("source")) & (
        (col("narrow") & col("source_narrow"))
        | (col("returns") & (col("weight") > 0.5))
    )
    low_degree_nodes = edges.filter("narrow").select("node", "narrow").distinct()
    flagged_edges = (
        skew_join(
            edges, low_degree_nodes.toDF("source", "source_narrow"), ["source"], "left"
        )
        .join(
            dominant_edges.toDF("node", "source", "returns"), ["node", "source"], "left"
        )
        .withColumn("skips", can_shortcut.eqNullSafe(True))
    )
    second_hop = edges.select("node", "source", "weight", "via", lit(True))
    second_hop = second_hop.toDF("source", "far", "further", "beyond", "skips")
    skipped_states = array_sort(
        array_union(array_append("via", col("source")), "beyond")
    )
    return (
        skew_join(flagged_edges, second_hop, ["source", "skips"], "left")
        .groupBy(
            "node",
            coalesce("far", "source").alias("source"),
            (coalesce(skipped_states, "via") if track_skipped else col("via")).alias(
                "via"
            ),
        )
        .agg(F.sum(col("weight") * coalesce("further", lit(1.0))).alias("weight"))
    )


def _normalize_weights(edges: DataFrame) -> DataFrame:
    """Normalize each node's weights to sum to one.

    Self-loops with an empty ``via`` are dropped: no removal blocks them, so they only delay
    absorption.
    """
    edges = edges.filter((col("node") != col("source")) | (size("via") > 0))
    edges = with_group_totals(edges, ["node"], total=F.sum("weight"))
    return edges.withColumn("weight", col("weight") / col("total")).drop("total")
