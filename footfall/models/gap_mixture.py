"""Within-session and between-session event gaps as a two-component log-normal mixture."""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, var_pop

from footfall.functions.times import seconds_between
from footfall.operators.timelines import with_next_user_event

log = logging.getLogger(__name__)

MIN_STDDEV = 0.1

# The logarithm of any gap in seconds is below 27, so there are at most 2,700 bins.
_BIN_WIDTH = 0.01
_SPLIT_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1.0)
_NUM_SPIKES = 3
_MAX_ITERATIONS = 2_000


class Mixture(NamedTuple):
    """A fitted two-component Gaussian mixture and its mean log-likelihood."""

    likelihood: float
    weights: np.ndarray
    means: np.ndarray
    stddevs: np.ndarray
    converged: bool


def fit_gap_mixture(events: DataFrame) -> DataFrame:
    """Fit ``within`` and ``between`` components to the log-transformed gaps between events.

    Spark aggregates the gaps into narrow bins with a count, mean and variance. These are sufficient
    for expectation-maximisation, so it can try multiple initialisations without rereading the
    events. Returns no rows if there are fewer than two distinct gap lengths.
    """
    gap = seconds_between("event_ts", "next.event_ts")
    log_gaps = (
        with_next_user_event(events, "event_ts")
        .filter(gap > 0)
        .select(F.log(gap).alias("log"))
    )
    bins = log_gaps.groupBy(floor(col("log") / _BIN_WIDTH))
    bins = bins.agg(count("*"), avg("log"), var_pop("log")).collect()
    _, counts, means, variances = np.array(sorted(bins), dtype=float).reshape(-1, 4).T

    names, parameters = [], np.empty((3, 0))
    if len(counts) > 1 or variances.any():
        bin_weights = counts / counts.sum()
        fits = [
            _run_em(assignment, bin_weights, means, variances)
            for assignment in _build_initial_assignments(bin_weights, means)
        ]
        best = max(fits, key=lambda fit: fit.likelihood)
        if not best.converged:
            log.warning(
                "the mixture of gaps has not converged after %d steps", _MAX_ITERATIONS
            )
        names = ["within", "between"]
        parameters = np.array(best[1:4])[:, np.argsort(best.means)]
    columns = {
        "component": pa.array(names, pa.string()),
        "gaps": np.full(len(names), counts.sum(), dtype=np.int64),
        **dict(zip(("weight", "mean_log_seconds", "stddev_log_seconds"), parameters)),
    }
    return events.sparkSession.createDataFrame(pa.table(columns))


def _build_initial_assignments(
    bin_weights: np.ndarray, bin_means: np.ndarray
) -> list[np.ndarray]:
    """Return initial masks for the first component: bins below a quantile or near a peak."""
    cdf = np.cumsum(bin_weights)
    split_masks = [cdf < quantile - 1e-12 for quantile in _SPLIT_QUANTILES]
    spike_masks = [
        abs(bin_means - bin_means[peak]) < MIN_STDDEV
        for peak in np.argsort(-bin_weights)[:_NUM_SPIKES]
    ]
    return split_masks + spike_masks


def _run_em(
    initial_assignment: np.ndarray,
    bin_weights: np.ndarray,
    bin_means: np.ndarray,
    bin_variances: np.ndarray,
) -> Mixture:
    responsibilities = np.array([initial_assignment, ~initial_assignment], dtype=float)
    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        mass = np.maximum(responsibilities, 1e-12) * bin_weights
        weights = mass.sum(axis=1)
        component_means = mass @ bin_means / weights
        squared_deviations = (bin_means - component_means[:, None]) ** 2 + bin_variances
        stddevs = np.maximum(
            np.sqrt((mass * squared_deviations).sum(axis=1) / weights), MIN_STDDEV
        )
        log_coefficients = np.log(weights / (stddevs * np.sqrt(2 * np.pi)))
        log_joint = log_coefficients[:, None] - squared_deviations / (
            2 * stddevs[:, None] ** 2
        )
        log_density = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_density)
        log_likelihood = bin_weights @ log_density
        if converged := log_likelihood - prev_log_likelihood < 1e-9:
            break
        prev_log_likelihood = log_likelihood
    return Mixture(
        log_likelihood, weights / weights.sum(), component_means, stddevs, converged
    )
