"""Path analysis over site sections: top paths to purchase and frequent sequential patterns."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from footfall.functions.events import EVENT_ORDER, is_event_type, event_position
from footfall.functions.measures import count_of, first_of
from footfall.functions.urls import section
from footfall.operators.skew import skew_join, top_n_per_group, with_group_totals
from footfall.operators.slots import aggregate_session_totals
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY
from footfall.workspace import Scratch, materialize

PATH_SEPARATOR = ">"

# The longest pattern that _prune_redundant_views is proven to preserve.
MAX_PATTERN_LENGTH = 4

_ITEMS_PER_MINING_TASK = 4_000_000


def get_top_paths_to_purchase(
    events: DataFrame, top_n: int = 50, usual_steps: int = 1_000
) -> DataFrame:
    """Return the most common section paths before a session's first purchase.

    Consecutive repeats are collapsed. Building a path string collects its steps into one row, so
    this is done unconditionally only for paths of up to ``usual_steps``. A longer path is built
    only if enough sessions share its exact length for it to reach the top ``top_n`` and, on a
    tie, its prefix sorts early enough.
    """
    steps, metrics = Scratch(events.sparkSession).keep_measured(
        apply_per_user(events, _get_steps_to_purchase),
        buyers=count_if(col("section").isNull()),
    )
    lengths = steps.groupBy(*SESSION_KEY).agg(count("section").alias("length"))
    long_sessions = materialize(lengths.filter(col("length") > usual_steps))
    order = [desc("sessions"), "path"]
    if long_sessions.isEmpty():
        paths = _count_paths(steps)
    else:
        short_paths = _count_paths(
            skew_join(steps, long_sessions, SESSION_KEY, "left_anti")
        )
        short_paths = materialize(short_paths.orderBy(*order).limit(top_n))
        candidates = _find_candidate_sessions(
            steps, long_sessions, short_paths.orderBy(*order).collect()[top_n - 1 :]
        )
        paths = short_paths.union(
            _count_paths(skew_join(steps, candidates, SESSION_KEY, "left_semi"))
        )
    top_paths = paths.orderBy(*order).limit(top_n)
    return top_paths.select(
        row_number().over(Window.orderBy(*order)).alias("path_rank"),
        "path",
        "sessions",
        (col("sessions") / metrics["buyers"]).alias("share"),
    )


def _get_steps_to_purchase(users: Timelines) -> DataFrame:
    """Return the section changes before a first purchase, plus that purchase with a null section."""
    path_events = (
        users.with_session(goal=first_of("purchase"))
        .filter(
            is_event_type("page_view", "purchase") & (event_position() <= col("goal"))
        )
        .withColumn("section", when(is_event_type("page_view"), section()))
    )
    is_repeat = coalesce(col("section") == col("previous.section"), lit(False))
    changes = users.with_previous(path_events, SESSION_KEY, "section").filter(
        ~is_repeat
    )
    return changes.select(*SESSION_KEY, *EVENT_ORDER, "section")


def _find_candidate_sessions(
    steps: DataFrame, long_sessions: DataFrame, cutoff_rows: list[Row]
) -> DataFrame:
    """Return the long sessions whose path could outrank the top-N cutoff, or all if there is none."""
    if not cutoff_rows:
        return long_sessions
    cutoff_path, cutoff_count = cutoff_rows[0]
    long_sessions = with_group_totals(long_sessions, ["length"], alike=count("*"))
    tied_steps = skew_join(
        steps,
        long_sessions.filter(col("alike") == cutoff_count),
        SESSION_KEY,
        "left_semi",
    )
    prefixes = top_n_per_group(
        tied_steps,
        "step",
        SESSION_KEY,
        EVENT_ORDER,
        cutoff_path.count(PATH_SEPARATOR) + 2,
    )
    tied_candidates = (
        _build_path_strings(prefixes)
        .filter(col("path") < cutoff_path)
        .select(*SESSION_KEY)
    )
    return tied_candidates.union(
        long_sessions.filter(col("alike") > cutoff_count).select(*SESSION_KEY)
    )


def _build_path_strings(steps: DataFrame) -> DataFrame:
    sections = sort_array(collect_list(event_position("section")))["section"]
    return steps.groupBy(*SESSION_KEY).agg(
        array_join(sections, PATH_SEPARATOR).alias("path")
    )


def _count_paths(steps: DataFrame) -> DataFrame:
    return _build_path_strings(steps).groupBy("path").agg(count("*").alias("sessions"))


def mine_frequent_sequences(
    events: DataFrame, min_support_percent: float = 1, usual_views: int = 500
) -> DataFrame:
    """Mine frequent sequential patterns of two to four sections, allowing gaps.

    Sessions with more than ``usual_views`` views are first pruned of redundant views.
    """
    scratch = Scratch(events.sparkSession)
    total_sessions = aggregate_session_totals(events).count()
    views, metrics = scratch.keep_measured(
        apply_per_user(events, _get_section_views), most=F.max("views")
    )

    def is_frequent(count_col: str) -> Column:
        return col(count_col) * 100 >= total_sessions * min_support_percent

    if (metrics["most"] or 0) > usual_views:
        section_counts = (
            views.select(*SESSION_KEY, "section").distinct().groupBy("section").count()
        )
        frequent_sections = scratch.keep(section_counts.filter(is_frequent("count")))
        is_long = col("views") > usual_views
        long_session_views = skew_join(
            views.filter(is_long), frequent_sections, ["section"], "left_semi"
        )
        pruned_views = _prune_redundant_views(long_session_views)
        views = views.filter(~is_long).select(*pruned_views.columns).union(pruned_views)
    itemsets = sort_array(collect_list(event_position(array("section").alias("item"))))[
        "item"
    ]
    sequences = views.groupBy(*SESSION_KEY).agg(itemsets.alias("sequence"))
    sequences = scratch.keep(sequences.select("sequence"))
    # Sessions without views are missing from the sequences, so this threshold errs on the low side.
    prefix_span = PrefixSpan(
        minSupport=min_support_percent / 100 * (1 - 1e-9),
        maxPatternLength=MAX_PATTERN_LENGTH,
        maxLocalProjDBSize=_ITEMS_PER_MINING_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.filter(is_frequent("freq") & (size("sequence") > 1)).select(
        array_join(flatten("sequence"), PATH_SEPARATOR).alias("pattern"),
        size("sequence").alias("pattern_length"),
        col("freq").alias("sessions"),
        (col("freq") / total_sessions).alias("support"),
    )


def _get_section_views(users: Timelines) -> DataFrame:
    views = users.with_session(views=count_of("page_view")).filter(
        is_event_type("page_view")
    )
    return views.select(*SESSION_KEY, *EVENT_ORDER, section().alias("section"), "views")


def _prune_redundant_views(views: DataFrame) -> DataFrame:
    """Drop views that cannot affect a session's patterns.

    A session contains a, b, c, d in order if and only if the first b after its first a comes before
    the last c before its last d. The first and last view of each section split the session into
    segments, and the views named in that rule are each the first or last of their section in a
    segment. All other views can be dropped without losing a pattern of up to four sections, so
    the bound on a session's size depends only on its number of distinct sections.
    """
    spans = views.groupBy(*SESSION_KEY, "section").agg(*_position_bounds())
    boundaries = spans.groupBy(*SESSION_KEY).agg(
        collect_list(struct("section", "first", "last")).alias("spans")
    )
    num_started = size(F.filter("spans", lambda span: span["first"] < event_position()))
    num_unfinished = size(
        F.filter("spans", lambda span: span["last"] > event_position())
    )
    segments = (
        skew_join(views, materialize(boundaries), SESSION_KEY)
        .groupBy(
            *SESSION_KEY,
            "section",
            num_started.alias("begun"),
            num_unfinished.alias("unfinished"),
        )
        .agg(*_position_bounds())
    )
    retained_views = segments.withColumn(
        "at", explode(array_distinct(array("first", "last")))
    )
    return retained_views.select(*SESSION_KEY, "at.*", "section")


def _position_bounds() -> tuple[Column, Column]:
    return F.min(event_position()).alias("first"), F.max(event_position()).alias("last")
