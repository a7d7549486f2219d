"""Product recommendations from an item-to-item neighbourhood model.

Two products are related when users navigate from one to the other, so the transition data grows
linearly with the events: there is no pairwise expansion of a user's history, and no user is scored
against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    log1p,
    stack,
)

from footfall.functions.times import time_literal
from footfall.functions.urls import product_id
from footfall.operators.skew import (
    repeat_rows,
    skew_join,
    top_n_per_group,
    with_row_number,
)
from footfall.operators.timelines import with_next_user_event
from footfall.workspace import Snapshots, materialize

# Added to a product's transition total to down-weight its neighbours when data is sparse.
_SHRINKAGE = 20
_SCAN_GROWTH = 8


def recommend(events: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Recommend ``count`` products per user that they had not interacted with before ``cutoff``.

    A product's score is the highest weight it gets from any product in the user's history. Short
    lists are padded with the most popular unseen products, with a score of zero.
    """
    interactions = events.filter(col("event_ts") < time_literal(cutoff))
    interactions = interactions.withColumn("product_id", product_id()).dropna(
        subset="product_id"
    )
    seen = interactions.groupBy("user_id", "product_id").agg(
        log1p(F.count("*")).alias("interest")
    )
    seen = materialize(seen)

    personalized = _find_top_unseen_products(
        seen, _rank_related_products(interactions), count
    )
    candidates = personalized.unionByName(
        _get_popular_fallbacks(seen, personalized, count)
    )
    candidates = candidates.withColumnRenamed("item_rank", "standing")
    ranked = top_n_per_group(candidates, "item_rank", ["user_id"], ["standing"], count)
    return ranked.select("user_id", "item_rank", "product_id", "score")


def _find_top_unseen_products(
    seen: DataFrame, related: DataFrame, count: int
) -> DataFrame:
    """Find each user's exact top ``count`` unseen products with a threshold algorithm.

    A product's neighbours are scanned by descending weight, in batches of increasing size, and
    only for users whose top results could still include the next neighbour.
    """
    snapshots = Snapshots(seen.sparkSession)
    rank = col("place")
    score = col("interest") * col("weight")
    order = [desc("score"), "product_id"]
    top_n = seen.limit(0).withColumnRenamed("interest", "score")
    pending, scanned, batch_end = seen, 0, 2 * count
    while True:
        batch = related.filter(rank.between(scanned + 1, batch_end))
        candidates = skew_join(pending, batch, ["product_id"])
        scored = (
            top_n.drop("item_rank")
            .union(candidates.select("user_id", "related", score))
            .groupBy("user_id", "product_id")
            .agg(F.max("score").alias("score"))
            .join(seen, ["user_id", "product_id"], "left_anti")
        )
        top_n, _ = snapshots.advance(
            top_n_per_group(scored, "item_rank", ["user_id"], order, count)
        )
        thresholds = top_n.filter(col("item_rank") == count).withColumnRenamed(
            "product_id", "last"
        )
        qualifies = (score > col("score")) | (
            (score == col("score")) & expr("related < last")
        )
        upcoming = skew_join(
            pending, related.filter(rank == batch_end + 1), ["product_id"]
        )
        eligible = skew_join(upcoming, thresholds, ["user_id"], "left").filter(
            qualifies | isnull("last")
        )
        pending = materialize(eligible.select(*seen.columns))
        if pending.isEmpty():
            return top_n
        scanned = batch_end
        batch_end = batch_end * _SCAN_GROWTH


def _rank_related_products(interactions: DataFrame) -> DataFrame:
    """Rank each product's neighbours by the number of users who navigated between the two."""
    source = col("product_id")
    target = col("next.product_id")
    both_directions = stack(lit(2), source, target, target, source).alias(
        "product_id", "related"
    )
    transitions = materialize(
        with_next_user_event(interactions, "product_id")
        .filter(source != target)
        .select("user_id", both_directions)
        .groupBy("product_id", "related")
        .agg(count_distinct("user_id").alias("turns"))
    )
    totals = transitions.groupBy("product_id").agg(F.sum("turns").alias("total"))
    ranked = with_row_number(
        transitions, "place", ["product_id"], [desc("turns"), "related"]
    )
    weight = (col("turns") / (col("total") + _SHRINKAGE)).alias("weight")
    weighted = skew_join(ranked, totals, ["product_id"])
    return materialize(weighted.select("product_id", "related", "place", weight))


def _get_popular_fallbacks(
    seen: DataFrame, personalized: DataFrame, count: int
) -> DataFrame:
    """Return popular unseen products for users with short lists, with ranks after ``count``.

    For a user who has seen ``n`` products, the top ``count + n`` include ``count`` unseen ones.
    """
    products = seen.groupBy("product_id").count()
    popular = with_row_number(
        products, "place", [], [desc("count"), "product_id"]
    ).drop("count")
    complete_users = personalized.filter(col("item_rank") == count)
    fallback_users = (
        seen.groupBy("user_id").count().join(complete_users, "user_id", "left_anti")
    )
    excluded = seen.select("user_id", "product_id").union(
        personalized.select("user_id", "product_id")
    )
    candidates = skew_join(
        repeat_rows(fallback_users, "place", col("count") + count), popular, ["place"]
    )
    unseen = candidates.join(excluded, ["user_id", "product_id"], "left_anti")
    rank = (col("place") + count).alias("item_rank")
    return unseen.select("user_id", "product_id", lit(0.0).alias("score"), rank)
