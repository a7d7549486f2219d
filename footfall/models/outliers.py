"""Session anomaly detection with a histogram-based outlier score (Goldstein and Dengel, 2012)."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from footfall.functions.measures import Measure, count_of
from footfall.operators.slots import aggregate_session_totals
from footfall.schemas import FUNNEL_STAGES, SESSION_KEY
from footfall.workspace import materialize

_SHARE_BINS = 5

# The weight a session contributes to the density of an adjacent bin.
_NEIGHBOUR_WEIGHT = 1 / 8


def score_session_outliers(events: DataFrame) -> DataFrame:
    """Return each timestamped session with its ``unusual_score`` and top contributing feature.

    The length, pace and event mix features are coarsely binned. A feature's surprisal is the log2
    ratio of the peak density to the smoothed density of other sessions at its bin, so it keeps
    growing with distance from the rest of the data. The score is the sum of the surprisals and is 0
    when every feature is at its mode. Among correlated features, such as length and duration or the
    event type shares, only the highest surprisal counts.
    """
    measures = {stage: count_of(stage) for stage in FUNNEL_STAGES}
    measures["missing_page"] = Measure(F.sum, col("page_url").isNull().cast("int"))
    sessions = materialize(
        aggregate_session_totals(events, num_events=count_of(), **measures)
    )

    num_events = col("num_events")
    duration = col("duration_seconds")
    seconds_per_event = try_divide(duration, num_events - 1)
    features = {
        "length": _log2_bin(num_events),
        "duration": _log2_bin(duration),
        "pace": _log2_bin(seconds_per_event),
        **{
            f"{name}_share": floor(col(name) / num_events * _SHARE_BINS)
            for name in measures
        },
    }
    binned = sessions.select(
        *[value.cast("int").alias(name) for name, value in features.items()]
    )
    # Each feature has at most 64 bins, so only a few hundred counts are collected to the driver.
    histograms = defaultdict(dict)
    bin_counts = (
        binned.unpivot([], list(features), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    for feature, bin_index, count in sorted(bin_counts.dropna().collect()):
        histograms[feature][bin_index] = count

    surprisals = {
        name: _surprisal(value, histograms[name]) for name, value in features.items()
    }
    mix_score = greatest(*[f"{stage}_share" for stage in FUNNEL_STAGES])
    score = (
        greatest("length", "duration")
        + col("pace")
        + mix_score
        + col("missing_page_share")
    )
    feature_scores = [
        struct(col(name).alias("bits"), lit(name).alias("trait")) for name in surprisals
    ]
    top_feature = greatest(*feature_scores)
    return sessions.withColumns(surprisals).select(
        *SESSION_KEY,
        "session_end",
        "num_events",
        "duration_seconds",
        seconds_per_event.alias("seconds_per_event"),
        score.alias("unusual_score"),
        when(top_feature["bits"] > 0, top_feature["trait"]).alias("most_unusual_trait"),
    )


def _surprisal(bin_col: Column, histogram: dict[int, int]) -> Column:
    def estimate_density(bin_index: int) -> float:
        """Return the smoothed leave-one-out session count for a bin."""
        other_counts = {**histogram, bin_index: histogram.get(bin_index, 1) - 1}
        return sum(
            count * _NEIGHBOUR_WEIGHT ** abs(n - bin_index)
            for n, count in other_counts.items()
        )

    if sum(histogram.values()) < 2:
        return lit(0.0)
    densities = [estimate_density(bin_index) for bin_index in range(max(histogram) + 1)]
    surprisals = [math.log2(max(densities) / density) for density in densities]
    return zeroifnull(get(lit(surprisals), bin_col.cast("int")))


def _log2_bin(value: Column) -> Column:
    return floor(log2(value + 1))
