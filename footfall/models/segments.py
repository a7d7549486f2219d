"""Behavioural user segmentation using k-means on session metrics."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from footfall.functions.measures import any_of, count_of
from footfall.operators.slots import aggregate_session_totals
from footfall.workspace import Scratch

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100


def segment_users(
    events: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each user's session metrics and ``segment``, numbered by ascending session count.

    Counts and durations are log-scaled so that a shared account does not become its own segment.
    K-means is sensitive to initialization, so the lowest-cost model of several runs is kept.
    """
    sessions = aggregate_session_totals(
        events, events=count_of(), bought=any_of("purchase")
    )
    user_metrics = sessions.groupBy("user_id").agg(
        count("*").alias("sessions"),
        avg("events").alias("avg_events"),
        avg("duration_seconds").alias("avg_duration_seconds"),
        avg(col("bought").cast("int")).alias("conversion_rate"),
    )
    features = [
        log1p(name) for name in ("sessions", "avg_events", "avg_duration_seconds")
    ]
    features.append(col("conversion_rate"))
    users, stats = Scratch(events.sparkSession).keep_measured(
        user_metrics,
        means=array(*[avg(feature) for feature in features]),
        spreads=array(*[stddev_pop(feature) for feature in features]),
    )
    feature_stats = zip(features, stats["means"], stats["spreads"])
    z_scores = [
        (feature - mean) / stddev for feature, mean, stddev in feature_stats if stddev
    ]
    if not z_scores:
        return users.withColumn("segment", lit(0))
    feature_vectors = users.select(array_to_vector(array(*z_scores)).alias("features"))
    kmeans = KMeans(k=num_segments, maxIter=_MAX_ITERATIONS, tol=5e-3)
    models = [kmeans.setSeed(seed).fit(feature_vectors) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("the segments have not converged after %d steps", _MAX_ITERATIONS)
    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    distances = array(
        *[sum((x - c) ** 2 for x, c in zip(z_scores, centre)) for centre in centres]
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest.cast("int"))
