"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_diff,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.times import time_literal
from footfall.models.classifier import fit_probability_column
from footfall.workspace import materialize

_FEATURES = ("idle_days", "active_days", "days_between", "activity")


def predict_churn(events: DataFrame, cutoff: date, period_days: int = 14) -> DataFrame:
    """Predict the churn probability of each user active in the period before ``cutoff``.

    Churn means having no events in the next period. The model is trained on features and labels
    shifted back one period, so its labels are known by the cutoff. Later events only populate
    ``churned`` and do not affect the probability.
    """
    period = timedelta(days=period_days)
    event_ts = col("event_ts")
    in_range = (event_ts >= time_literal(cutoff - 2 * period)) & (
        event_ts < time_literal(cutoff + period)
    )
    daily_counts = (
        events.filter(in_range)
        .groupBy("user_id", to_date(event_ts).alias("day"))
        .count()
    )
    daily_counts = materialize(daily_counts)
    train_df = _build_user_features(daily_counts, cutoff - period, period_days)
    probability = fit_probability_column(train_df, "churned", _FEATURES).alias(
        "churn_probability"
    )
    scoring_df = _build_user_features(daily_counts, cutoff, period_days)
    return scoring_df.select("user_id", "recent_events", "churned", probability)


def _build_user_features(
    daily_counts: DataFrame, cutoff: date, period_days: int
) -> DataFrame:
    age_days = date_diff(lit(cutoff), "day")
    is_recent = age_days.between(1, period_days)
    in_label_period = age_days.between(1 - period_days, 0)
    recent_age_days = when(is_recent, age_days)
    features = daily_counts.groupBy("user_id").agg(
        sum_if(is_recent, "count").alias("recent_events"),
        (count_if(in_label_period) == 0).cast("int").alias("churned"),
        F.min(recent_age_days).alias("idle_days"),
        log1p(count_if(is_recent)).alias("active_days"),
        (F.max(recent_age_days) - F.min(recent_age_days)).alias("days_between"),
    )
    return features.filter(col("recent_events") > 0).withColumn(
        "activity", log("recent_events")
    )
