"""Queries that train and apply a model in a single call."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.models.churn import predict_churn
from footfall.models.conversion import predict_conversion
from footfall.models.forecast import forecast_hourly_events
from footfall.models.gap_mixture import fit_gap_mixture
from footfall.models.next_page import predict_next_page
from footfall.models.outliers import score_session_outliers
from footfall.models.recommendations import recommend
from footfall.models.segments import segment_users
from footfall.sources.inputs import processed_events

# Default split dates: models train on earlier data and predict from these dates onward.
CUTOFF = date(2025, 3, 3)
FORECAST_START = date(2025, 3, 10)


def session_conversion_model(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a session's conversion probability from its first three events."""
    return predict_conversion(processed_events(spark, sf_dir), cutoff)


def user_churn_model(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a recently active user is inactive for the next two weeks."""
    return predict_churn(processed_events(spark, sf_dir), cutoff)


def user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into four behavioural segments."""
    return segment_users(processed_events(spark, sf_dir))


def product_recommendations(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products for each user."""
    return recommend(processed_events(spark, sf_dir), cutoff)


def next_page_model(
    spark: SparkSession, sf_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the next page a visitor will open, for prefetching."""
    return predict_next_page(processed_events(spark, sf_dir), cutoff)


def hourly_traffic_forecast(
    spark: SparkSession, sf_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast one week of hourly event volume from the preceding five weeks."""
    return forecast_hourly_events(processed_events(spark, sf_dir), first_day)


def learned_session_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a mixture model of within- and between-session gaps, to inform the session timeout."""
    return fit_gap_mixture(processed_events(spark, sf_dir))


def unusual_session_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute session outlier scores from event rate, session length and event mix."""
    return score_session_outliers(processed_events(spark, sf_dir))
