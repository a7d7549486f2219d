"""Graph algorithms as iterative joins. They run until convergence, not a fixed number of times.

Edges have the columns ``node``, ``source`` and ``weight``: a node's value is computed from the
values of its sources. Each Spark job runs several iterations. Its result is materialized to
truncate the lineage, and convergence metrics are collected in the same pass.
"""

import itertools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from footfall.operators.skew import skew_join, with_group_totals
from footfall.workspace import Scratch, Snapshots

ITERATIONS_PER_JOB = 4
LOW_IN_DEGREE_THRESHOLD = 4


def with_source_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Inner-join each edge to the row of its source node in ``values``."""
    # In a self-join the analyzer copies the right side, so put the smaller plan there.
    return skew_join(values.withColumnRenamed("node", "source"), edges, ["source"])


def shortcut_chains(
    edges: DataFrame,
    combine_series: Callable[[Column, Column], Column],
    combine_parallel: Callable[[str], Column],
) -> DataFrame:
    """Replace each edge between two low in-degree nodes with edges from the source's sources.

    Each call halves the iterations needed for a long chain, such as a crawler's path. No node
    gains more than a dozen edges, and self-loops on low in-degree nodes are dropped.
    """
    edges = with_group_totals(edges, ["node"], sources=count("*"))
    is_low_degree = col("sources") <= LOW_IN_DEGREE_THRESHOLD
    low_degree = edges.filter(is_low_degree).drop("sources")
    high_degree = edges.filter(~is_low_degree).drop("sources")
    second_hop = low_degree.select("node", "source", "weight").toDF(
        "source", "far", "further"
    )
    combined = coalesce(combine_series(col("weight"), col("further")), "weight")
    shortcuts = (
        skew_join(low_degree, second_hop, ["source"], "left")
        .select(
            "node", coalesce("far", "source").alias("source"), combined.alias("weight")
        )
        .filter(col("node") != col("source"))
        .groupBy("node", "source")
        .agg(combine_parallel("weight").alias("weight"))
    )
    return high_degree.unionByName(shortcuts)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's PageRank ``score`` to within the relative ``tolerance``.

    The scores are proportional to the solution of ``x = 1 + damping * P'x``, which needs no
    special case for dangling nodes. After each job ``x`` is rescaled so that the mass leaving the
    graph equals the mass entering it, which removes the slowest-decaying error component. If no
    value changes in a job by more than a given fraction of its value after the first job, that
    fraction also bounds the relative error.
    """
    snapshots = Snapshots(nodes.sparkSession)
    with Scratch(nodes.sparkSession) as scratch:
        edges = with_group_totals(edges, ["source"], leaving=F.sum("weight"))
        damped_weight = damping * col("weight") / col("leaving")
        edges = scratch.keep(
            edges.select("node", "source", damped_weight.alias("weight"))
        )
        out_weights = edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("passed")
        )
        nodes = scratch.keep(nodes.join(out_weights, "node", "left").fillna(0.0))
        teleport = nodes.select("node", lit(1.0))
        contribution = (col("weight") * col("value")).alias("value")

        state = nodes.withColumns(
            {"value": lit(0.0), "floor": lit(None).cast("double")}
        )
        while True:
            ranks = state.select("node", "value")
            for _ in range(ITERATIONS_PER_JOB):
                contributions = (
                    with_source_values(edges, ranks)
                    .select("node", contribution)
                    .union(teleport)
                )
                ranks = contributions.groupBy("node").agg(F.sum("value").alias("value"))
            state = ranks.join(state.withColumnRenamed("value", "before"), "node")
            state, metrics = snapshots.advance(
                state.withColumn("floor", coalesce("floor", "value")),
                change=F.max(F.abs(col("value") - col("before")) / col("floor")),
                leaving=avg(col("value") * (1 - col("passed"))),
                total=F.sum("value"),
            )
            if metrics["change"] is None or metrics["change"] <= tolerance / 2:
                return state.select(
                    "node", (col("value") / metrics["total"]).alias("score")
                )
            state = state.withColumn("value", col("value") / metrics["leaving"]).drop(
                "before"
            )


def compute_shortest_distances(origin: str, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` in hops from ``origin`` to itself and each reachable node."""
    spark = edges.sparkSession
    edges = edges.filter((col("node") != origin) & (col("node") != col("source")))
    edges = edges.select("node", "source", lit(1).alias("weight"))
    distances = spark.range(0, 1, 1, 1).select(
        lit(origin).alias("node"), lit(0).alias("distance")
    )
    new_distance = (col("distance") + col("weight")).alias("distance")
    snapshots, prev_metrics = Snapshots(spark), None
    with Scratch(spark) as scratch:
        for job in itertools.count(1):
            reached = distances
            for _ in range(ITERATIONS_PER_JOB):
                candidates = (
                    with_source_values(edges, reached)
                    .select("node", new_distance)
                    .union(distances)
                )
                reached = candidates.groupBy("node").agg(
                    F.min("distance").alias("distance")
                )
            distances, metrics = snapshots.advance(
                reached,
                nodes=count("*"),
                total=F.sum("distance"),
                farthest=F.max("distance"),
            )
            if (
                metrics["farthest"] < job * ITERATIONS_PER_JOB
                or metrics == prev_metrics
            ):
                break
            if job > 1:
                edges = scratch.keep(shortcut_chains(edges, operator.add, F.min))
            prev_metrics = metrics
    return distances


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-isolated node with the smallest member of its component as ``root``.

    ``pairs`` has the columns ``node`` and ``other``. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so a chain takes a
    number of passes that is logarithmic in its length and the edge count never grows.
    """
    node = col("node")
    other = col("other")
    min_neighbor = col("least")
    edges = pairs.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    snapshots = Snapshots(pairs.sparkSession)
    edges, metrics = snapshots.advance(edges.distinct(), moved=count("*"))
    while metrics["moved"]:
        parents = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
        large_star = skew_join(edges, parents, ["other"], "left").select(
            node,
            coalesce(min_neighbor, other).alias("other"),
            min_neighbor.isNotNull().alias("lifted"),
        )
        is_min_neighbor = other == min_neighbor
        small_star = with_group_totals(
            large_star, ["node"], least=F.min("other")
        ).select(
            when(is_min_neighbor, node).otherwise(other).alias("node"),
            min_neighbor.alias("other"),
            (col("lifted") | ~is_min_neighbor).alias("moved"),
        )
        small_star = small_star.groupBy("node", "other").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = snapshots.advance(small_star, moved=count_if("moved"))
    roots = edges.select(other, other.alias("root")).distinct()
    return edges.select(node, other.alias("root")).union(roots)
