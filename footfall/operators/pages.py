"""Page reports: entries and exits, top pages, dwell times and transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    to_date,
    try_divide,
    when,
)

from footfall.functions.events import (
    has_event_time,
    is_event_type,
    is_page_view,
    event_position,
)
from footfall.functions.measures import Measure, any_of, count_of
from footfall.functions.numbers import safe_divide
from footfall.functions.times import seconds_between
from footfall.operators.percentiles import build_histogram, percentile
from footfall.operators.skew import top_n_per_group, with_group_totals
from footfall.operators.slots import aggregate_session_totals
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY
from footfall.workspace import materialize


def get_views_with_next_page(events: DataFrame, **measures: Measure) -> DataFrame:
    """Return timestamped page views that have a URL, with their session and any ``next_page``."""

    def add_next_page(users: Timelines) -> DataFrame:
        views = users.with_session(**measures).filter(is_page_view())
        return users.with_next(views, SESSION_KEY, "page_url")

    return (
        apply_per_user(events, add_next_page)
        .withColumn("next_page", col("next.page_url"))
        .drop("next")
    )


def count_entries_and_exits(events: DataFrame) -> DataFrame:
    """Count views, session entries, exits and bounces per page."""
    view_position = when(is_page_view(), event_position("page_url"))
    sessions = aggregate_session_totals(
        events,
        entry=Measure(F.min, view_position),
        exit=Measure(F.max, view_position),
        events=count_of(),
        bought=any_of("purchase"),
    )
    entries_and_exits = sessions.unpivot(
        ["events", "bought"],
        [col(f"{role}.page_url").alias(role) for role in ("entry", "exit")],
        "role",
        "page_url",
    )
    views = events.filter(has_event_time() & is_page_view()).select(
        "page_url", lit("view").alias("role")
    )
    is_entry = col("role") == "entry"
    pages = (
        views.unionByName(
            entries_and_exits.filter(col("page_url").isNotNull()),
            allowMissingColumns=True,
        )
        .groupBy("page_url")
        .agg(
            count_if(col("role") == "view").alias("views"),
            count_if(is_entry).alias("entries"),
            count_if(col("role") == "exit").alias("exits"),
            count_if(is_entry & (col("events") == 1)).alias("bounces"),
            count_if(is_entry & col("bought")).alias("converting_entries"),
        )
    )
    bounce_rate = safe_divide("bounces", "entries").alias("bounce_rate")
    return pages.select(
        "page_url",
        "views",
        "entries",
        "exits",
        "bounces",
        bounce_rate,
        "converting_entries",
    )


def get_top_pages_per_day(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most viewed pages, with unique visitors and share of the day's views."""
    views = events.filter(has_event_time() & is_page_view()).withColumn(
        "dt", to_date("event_ts")
    )
    pages = views.groupBy("dt", "page_url").agg(
        count("*").alias("views"), count_distinct("user_id").alias("visitors")
    )
    top_pages = top_n_per_group(
        pages, "view_rank", ["dt"], [desc("views"), "page_url"], top_n
    )
    share = (col("views") / col("count")).alias("share")
    return top_pages.join(views.groupBy("dt").count(), "dt").select(
        "dt", "view_rank", "page_url", "views", "visitors", share
    )


def compute_dwell_times(events: DataFrame) -> DataFrame:
    """Compute the mean and median seconds until the session's next page view, per page."""

    def add_next_view_time(users: Timelines) -> DataFrame:
        views = users.with_session().filter(is_event_type("page_view"))
        return users.with_next(views, SESSION_KEY, "event_ts")

    dwell_times = (
        apply_per_user(events, add_next_view_time)
        .filter(col("page_url").isNotNull())
        .withColumn("dwell", seconds_between("event_ts", "next.event_ts"))
    )
    total_seconds = F.sum(col("dwell") * col("frequency"))
    histogram = build_histogram(dwell_times, ["page_url"], "dwell")
    return histogram.groupBy("page_url").agg(
        F.sum("frequency").alias("views"),
        F.max("known").alias("timed_views"),
        try_divide(total_seconds, F.max("known")).alias("avg_dwell_seconds"),
        percentile("dwell", 50).alias("median_dwell_seconds"),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions for each pair of consecutively viewed pages."""
    transitions = get_views_with_next_page(events).filter(col("next_page").isNotNull())
    pairs = transitions.groupBy(
        col("page_url").alias("from_page"), col("next_page").alias("to_page")
    )
    pairs = pairs.agg(
        count("*").alias("moves"), count_distinct(*SESSION_KEY).alias("sessions")
    )
    pairs = with_group_totals(materialize(pairs), ["from_page"], leaving=F.sum("moves"))
    return pairs.withColumn("probability", col("moves") / col("leaving")).drop(
        "leaving"
    )
