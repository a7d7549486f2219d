"""Next-page prediction using a Markov model with hierarchical smoothing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from footfall.functions.measures import last_time
from footfall.functions.times import time_literal
from footfall.functions.urls import bare_path, section
from footfall.operators.pages import get_views_with_next_page
from footfall.operators.skew import skew_join, with_group_totals
from footfall.workspace import materialize

_LEVELS = ("site", "section", "path", "page_url")


def predict_next_page(
    events: DataFrame, cutoff: date, prior_weight: float = 5.0
) -> DataFrame:
    """Predict each page transition in the sessions that start on or after ``cutoff``.

    The model is trained on sessions that end before the cutoff. From coarsest to finest, a
    transition's contexts are the site, section, URL without the query string, and full URL. Each
    context adds ``prior_weight`` pseudo-counts that follow its parent's distribution to its observed
    counts, so every transition contributes and sparse contexts shrink towards their parent.
    """
    views = get_views_with_next_page(events, session_end=last_time()).select(
        "event_id",
        "page_url",
        "next_page",
        (col("session_end") < time_literal(cutoff)).alias("training"),
        (col("session_start") >= time_literal(cutoff)).alias("later"),
    )
    views = materialize(views)
    contexts = {"site": lit(""), "section": section(), "path": bare_path()}
    # An exit page targets itself, so there is a prediction even with no observed transitions.
    target = coalesce("next_page", "page_url").alias("target")
    counts = (
        views.filter("training").groupBy("page_url", target).agg(count("next_page"))
    )
    counts = materialize(
        counts.toDF("page_url", "target", "moves").withColumns(contexts)
    )

    transitions = views.filter("later").dropna(subset="next_page")
    predictions = materialize(
        transitions.select("page_url").distinct().withColumns(contexts)
    )
    predictions = predictions.withColumn("predicted_page", lit(None).cast("string"))
    probs = None
    for depth in range(1, len(_LEVELS) + 1):
        keys = list(_LEVELS[:depth])
        probs = materialize(_smooth_probabilities(counts, keys, probs, prior_weight))
        predictions = skew_join(
            predictions, _get_top_targets(probs, keys).drop("chance"), keys, "left"
        )
        predictions = predictions.withColumn(
            "predicted_page", coalesce("target", "predicted_page")
        )
        predictions = predictions.drop("target")
    joined = skew_join(
        transitions, predictions.select("page_url", "predicted_page"), ["page_url"]
    )
    return joined.select("event_id", "page_url", "next_page", "predicted_page")


def _smooth_probabilities(
    counts: DataFrame,
    keys: list[str],
    parent_probs: DataFrame | None,
    prior_weight: float,
) -> DataFrame:
    """Compute the smoothed probability (``chance``) of each context's candidate targets.

    The candidates are the context's observed targets and its parent's top target. No other target
    can be the most likely.
    """
    candidates = counts.select(*keys, "target", "moves")
    if parent_probs is not None:
        parent_targets = _get_top_targets(parent_probs, keys[:-1])
        inherited_targets = skew_join(
            candidates.select(*keys).distinct(), parent_targets, keys[:-1]
        )
        candidates = candidates.union(inherited_targets.select(*keys, "target", lit(0)))
    candidates = candidates.groupBy(*keys, "target").agg(F.sum("moves").alias("moves"))
    candidates = with_group_totals(candidates, keys, total=F.sum("moves"))
    weight = col("moves")
    if parent_probs is not None:
        candidates = skew_join(candidates, parent_probs, [*keys[:-1], "target"])
        weight += prior_weight * col("chance")
    return candidates.select(
        *keys, "target", (weight / (col("total") + prior_weight)).alias("chance")
    )


def _get_top_targets(probs: DataFrame, keys: list[str]) -> DataFrame:
    top_target = min_by("target", struct(-col("chance"), "target")).alias("target")
    return probs.groupBy(*keys).agg(top_target, F.max("chance").alias("chance"))
