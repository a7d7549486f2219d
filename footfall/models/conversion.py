"""Conversion prediction from a session's first events and the user's history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    log1p,
    size,
    sort_array,
)

from footfall.functions.events import EVENT_ORDER, event_position
from footfall.functions.measures import any_of, last_time
from footfall.functions.times import seconds_between, time_literal
from footfall.functions.urls import section
from footfall.models.classifier import fit_probability_column
from footfall.operators.skew import earlier, top_n_per_group
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY
from footfall.workspace import materialize

OPENING_EVENTS = 3

# Pseudo-count of non-converting sessions per user, so one purchase does not dominate the rate.
_PRIOR_SESSIONS = 3

_NUMERIC_FEATURES = ("opening_seconds", "earlier_sessions", "earlier_rate")
_CATEGORICAL_FEATURES = tuple(
    f"{feature}_{n}" for feature in ("type", "section") for n in range(OPENING_EVENTS)
)


def predict_conversion(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions that end before ``cutoff`` and score those that start on or after it.

    A session is eligible only if it reaches ``OPENING_EVENTS`` events without a purchase.
    """
    sessions = materialize(apply_per_user(events, _build_session_features))
    train_df = sessions.filter(col("session_end") < time_literal(cutoff))
    scoring_df = sessions.filter(col("session_start") >= time_literal(cutoff))
    probability = fit_probability_column(
        train_df, "converted", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )
    return scoring_df.select(
        *SESSION_KEY, "converted", probability.alias("purchase_probability")
    )


def _build_session_features(users: Timelines) -> DataFrame:
    """Return eligible sessions with their label and features as of the last opening event."""
    sessionized = users.with_session(session_end=last_time(), bought=any_of("purchase"))
    first_events = top_n_per_group(
        sessionized, "step", SESSION_KEY, EVENT_ORDER, OPENING_EVENTS
    )
    opening_events = sort_array(
        collect_list(event_position("event_type", section().alias("section")))
    )
    history_window = earlier(Window.partitionBy("user_id").orderBy("session_start"))
    eligible_sessions = (
        first_events.groupBy(*SESSION_KEY, "session_end", "bought")
        .agg(opening_events.alias("opening"))
        .withColumns(
            {
                "visits": count("*").over(history_window),
                "buys": count_if("bought").over(history_window),
            }
        )
        .filter(size("opening") == OPENING_EVENTS)
        .filter(~array_contains("opening.event_type", "purchase"))
    )
    opening_seconds = seconds_between("session_start", array_max("opening.event_ts"))
    return eligible_sessions.select(
        *SESSION_KEY,
        "session_end",
        col("bought").cast("int").alias("converted"),
        log1p("visits").alias("earlier_sessions"),
        (col("buys") / (col("visits") + _PRIOR_SESSIONS)).alias("earlier_rate"),
        log1p(opening_seconds).alias("opening_seconds"),
        *[
            col("opening.event_type")[n].alias(f"type_{n}")
            for n in range(OPENING_EVENTS)
        ],
        *[
            col("opening.section")[n].alias(f"section_{n}")
            for n in range(OPENING_EVENTS)
        ],
    )
