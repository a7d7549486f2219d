"""User-level aggregations: profiles, time to purchase, bot detection and shared-device groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    floor,
    lag,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from footfall.functions.events import has_event_time, is_page_view
from footfall.functions.measures import count_of, first_time_of
from footfall.functions.times import HOUR_SECONDS, epoch_seconds, seconds_between
from footfall.operators.graphs import connected_components
from footfall.operators.skew import skew_join, so_far, with_group_totals
from footfall.operators.slots import (
    build_session_slots,
    aggregate_session_totals,
    user_slot_window,
)
from footfall.workspace import materialize

_SECONDS_PER_MINUTE = 60


def build_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's tenure, activity, longest daily streak, purchases and most viewed page."""
    slots = build_session_slots(
        events, events=count_of(), purchases=count_of("purchase")
    )
    day = to_date("first_ts")
    slots = slots.withColumn(
        "days_on", date_diff(day, lag(day).over(user_slot_window()))
    )
    is_first_slot = col("days_on").isNull()
    streak_start = F.max(when(is_first_slot | (col("days_on") > 1), day))
    slots = slots.withColumn(
        "streak", date_diff(day, streak_start.over(so_far(user_slot_window())))
    )
    intra_session_gap = when(col("opens"), 0).otherwise(col("pause"))
    session_seconds = seconds_between("first_ts", "last_ts") + intra_session_gap
    users = slots.groupBy("user_id").agg(
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        count_if(is_first_slot | (col("days_on") > 0)).alias("active_days"),
        (F.max("streak").cast("long") + 1).alias("longest_streak_days"),
        count_if("opens").alias("sessions"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.sum(session_seconds).alias("total_session_seconds"),
    )
    views = (
        events.filter(has_event_time() & is_page_view())
        .groupBy("user_id", "page_url")
        .count()
    )
    top_page = min_by("page_url", struct(-col("count"), "page_url")).alias("top_page")
    return users.join(views.groupBy("user_id").agg(top_page), "user_id", "left")


def compute_time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Compute each buyer's time and sessions to first purchase, and time to repeat purchase."""
    slots = build_session_slots(events, bought_at=first_time_of("purchase"))
    purchase_session = when(col("bought_at").isNotNull(), col("session_num"))
    slots = slots.withColumn(
        "first_buying", F.min(purchase_session).over(so_far(user_slot_window()))
    )
    first_purchase = F.min("bought_at")
    repeat_purchase = F.min(
        when(col("session_num") > col("first_buying"), col("bought_at"))
    )
    users = slots.groupBy("user_id").agg(
        first_purchase.alias("first_purchase_ts"),
        seconds_between(F.min("first_ts"), first_purchase).alias("seconds_to_purchase"),
        F.min("first_buying").alias("sessions_to_purchase"),
        seconds_between(first_purchase, repeat_purchase).alias("seconds_to_repeat"),
    )
    return users.dropna(subset="first_purchase_ts")


def compute_bot_signals(
    events: DataFrame,
    peak_limit: int = 30,
    session_limit_seconds: int = 4 * HOUR_SECONDS,
) -> DataFrame:
    """Compute each user's peak 60-second event count and longest session, and flag likely bots."""
    dated = events.filter(has_event_time())
    counts_per_second = dated.groupBy(
        "user_id", epoch_seconds("event_ts").alias("second")
    ).count()
    # Copy each hour's last seconds into the next hour so every sliding window fits in one partition.
    second = col("second")
    hours = [
        floor((second + offset) / HOUR_SECONDS)
        for offset in (0, _SECONDS_PER_MINUTE - 1)
    ]
    window = Window.partitionBy("user_id", "hour").orderBy("second")
    peaks = (
        counts_per_second.withColumn("hour", explode(sequence(*hours)))
        .withColumn(
            "in_span",
            F.sum("count").over(window.rangeBetween(1 - _SECONDS_PER_MINUTE, 0)),
        )
        .groupBy("user_id")
        .agg(F.max("in_span").alias("peak_events_per_minute"))
    )
    sessions = aggregate_session_totals(events, events=count_of()).groupBy("user_id")
    users = sessions.agg(
        F.sum("events").alias("events"),
        F.max("duration_seconds").alias("longest_session_seconds"),
    )
    has_high_rate = col("peak_events_per_minute") >= peak_limit
    has_long_session = col("longest_session_seconds") > session_limit_seconds
    return users.join(peaks, "user_id").select(
        "user_id",
        "events",
        (col("events") / dated.select(count("*")).scalar()).alias("event_share"),
        "peak_events_per_minute",
        "longest_session_seconds",
        (has_high_rate | has_long_session).alias("suspect"),
    )


def find_linked_groups(events: DataFrame) -> DataFrame:
    """Assign each user to a connected component of users linked by shared ``session_id`` values."""
    session_users = materialize(events.select("session_id", "user_id").distinct())
    by_session = session_users.filter(col("session_id") != "").groupBy("session_id")
    session_stats = by_session.agg(
        F.min("user_id").alias("other"), count("*").alias("users")
    )
    # Linking each user to the session's minimum user ID connects them without generating all pairs.
    edges = skew_join(
        session_users, session_stats.filter(col("users") > 1), ["session_id"]
    )
    components = connected_components(
        edges.select(col("user_id").alias("node"), "other")
    )
    members = components.select(
        col("node").alias("user_id"), col("root").alias("group_id")
    )
    members = with_group_totals(
        materialize(members), ["group_id"], group_size=count("*")
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
        .fillna({"group_size": 1})
    )
