"""Ordered and unordered funnel metrics for page view, click, add-to-cart and purchase."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    posexplode,
    to_date,
    when,
)

from footfall.functions.events import (
    EVENT_ORDER,
    has_event_time,
    is_event_type,
    event_position,
)
from footfall.functions.measures import any_of, first_of
from footfall.functions.numbers import safe_divide
from footfall.functions.times import WEEK_SECONDS, seconds_between
from footfall.operators.skew import so_far
from footfall.operators.slots import join_session, aggregate_session_totals
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import FUNNEL_STAGES, SESSION_KEY

_STAGE_FLAGS = tuple(f"has_{stage}" for stage in FUNNEL_STAGES)


def drop_off(events: DataFrame) -> DataFrame:
    """Count sessions per start day and stage, with conversion from the previous and first stage."""
    counts = array(*[count_if(flag) for flag in _STAGE_FLAGS])
    daily = _get_session_stage_flags(events).groupBy("dt").agg(counts.alias("counts"))
    stages = daily.select(
        "*", posexplode("counts").alias("index", "sessions")
    ).withColumns(
        {"before": get("counts", col("index") - 1), "entered": get("counts", 0)}
    )
    return stages.select(
        "dt",
        (col("index") + 1).alias("stage_no"),
        get(lit(list(FUNNEL_STAGES)), "index").alias("stage"),
        "sessions",
        (col("before") - col("sessions")).alias("dropped_sessions"),
        when(col("index") > 0, safe_divide("sessions", "before")).alias("step_rate"),
        safe_divide("sessions", "entered").alias("overall_rate"),
    )


def stage_mix(events: DataFrame) -> DataFrame:
    """Count sessions per start day by the exact set of stages they reach."""
    grouped = _get_session_stage_flags(events).groupBy("dt", *_STAGE_FLAGS)
    share = col("sessions") / F.sum("sessions").over(Window.partitionBy("dt"))
    return grouped.agg(count("*").alias("sessions")).withColumn("share", share)


def ordered_by_session(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage in funnel order, per start day."""
    stage_times = apply_per_user(
        events,
        lambda users: _compute_stage_times(users, users.with_session(), SESSION_KEY),
    )
    return stage_times.groupBy(to_date("session_start").alias("dt")).agg(
        count("*").alias("total_sessions"),
        *[count(stage).alias(f"reached_{stage}") for stage in FUNNEL_STAGES],
        avg(seconds_between("page_view", "purchase")).alias("avg_seconds_to_purchase"),
    )


def ordered_by_user(events: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Count users reaching each stage in order within the time limit, by first page view date."""

    def seconds_to(stage: str) -> Column:
        seconds = seconds_between("page_view", stage)
        return when(seconds <= within_seconds, seconds)

    dated = events.filter(has_event_time())
    stage_times = apply_per_user(
        dated, lambda users: _compute_stage_times(users, users.events, ["user_id"])
    )
    entered = stage_times.filter(col("page_view").isNotNull())
    return entered.groupBy(to_date("page_view").alias("cohort_dt")).agg(
        count("*").alias("entered_users"),
        count(seconds_to("click")).alias("click_users"),
        count(seconds_to("add_to_cart")).alias("cart_users"),
        count(seconds_to("purchase")).alias("purchase_users"),
        avg(seconds_to("purchase")).alias("avg_seconds_to_purchase"),
    )


def orphan_purchases(events: DataFrame) -> DataFrame:
    """Return purchases whose session lacks a prior page view, a prior add-to-cart, or both."""
    measures = {
        f"had_{stage}": first_of(stage) for stage in ("page_view", "add_to_cart")
    }
    flags = {
        name: coalesce(col(name) < event_position(), lit(False)) for name in measures
    }
    return (
        join_session(events.filter(is_event_type("purchase")), events, **measures)
        .withColumns(flags)
        .filter(~least(*measures))
        .select("event_id", "user_id", "event_ts", "session_start", *measures)
    )


def _get_session_stage_flags(events: DataFrame) -> DataFrame:
    return aggregate_session_totals(
        events, **dict(zip(_STAGE_FLAGS, map(any_of, FUNNEL_STAGES)))
    )


def _with_funnel_depth(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``chain``: the number of consecutive stages the group has passed, ending at this event."""
    running_window = so_far(Window.partitionBy(*keys).orderBy(*EVENT_ORDER))
    depth = col("chain")
    df = df.withColumn("chain", lit(1))
    for stage, next_stage in pairwise(FUNNEL_STAGES):
        max_depth = F.max(when(is_event_type(stage), depth).otherwise(0)).over(
            running_window
        )
        df = df.withColumn(
            "chain", when(is_event_type(next_stage), max_depth + 1).otherwise(depth)
        )
    return df


def _compute_stage_times(
    users: Timelines, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the time each group first reached each stage in funnel order, one column per stage."""

    def get_candidate_steps(df: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        # Whichever stage a user has reached at the start of a chunk, only the first event of each
        # event type and funnel depth can advance them: at most ten rows per chunk.
        grouped = _with_funnel_depth(df, chunk_keys).groupBy(
            *chunk_keys, "event_type", "chain"
        )
        return grouped.agg(F.min(event_position()).alias("first")).select(
            *keys, "event_type", "first.*"
        )

    stage_times = [
        F.min(
            when(is_event_type(stage) & (col("chain") == depth), col("event_ts"))
        ).alias(stage)
        for depth, stage in enumerate(FUNNEL_STAGES, start=1)
    ]
    return (
        _with_funnel_depth(users.thinned(df, keys, get_candidate_steps), keys)
        .groupBy(*keys)
        .agg(*stage_times)
    )
