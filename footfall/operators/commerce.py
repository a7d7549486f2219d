"""Conversion and attribution metrics for products, searches, entry sections, clicks and carts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from footfall.functions.events import has_event_time, is_event_type, event_position
from footfall.functions.measures import Measure, first_time_of, last_of
from footfall.functions.numbers import safe_divide, sum_if
from footfall.functions.times import WEEK_SECONDS, epoch_seconds, seconds_between
from footfall.functions.urls import product_id, search_term, section
from footfall.operators.skew import earlier, skew_join
from footfall.operators.slots import (
    join_session,
    build_session_slots,
    aggregate_session_totals,
)
from footfall.operators.timelines import Timelines, apply_per_user
from footfall.schemas import SESSION_KEY

CLICK_LOOKBACK_SECONDS = 1_800


def product_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per product with a view, click, add-to-cart, and purchase after the add."""
    stages = {
        "view_sessions": is_event_type("page_view"),
        "click_sessions": is_event_type("click"),
        "cart_sessions": is_event_type("add_to_cart"),
        "purchase_sessions": is_event_type("add_to_cart") & _purchase_follows(),
    }

    def flag_session_stages(timelines: Timelines) -> DataFrame:
        return (
            timelines.with_session(last_purchase=last_of("purchase"))
            .filter(col("product_id").isNotNull())
            .groupBy(*SESSION_KEY, "product_id")
            .agg(*[F.max(reached).alias(name) for name, reached in stages.items()])
        )

    return (
        apply_per_user(
            events.withColumn("product_id", product_id()), flag_session_stages
        )
        .groupBy("product_id")
        .agg(*[count_if(name).alias(name) for name in stages])
        .withColumn("cart_rate", safe_divide("cart_sessions", "view_sessions"))
    )


def search_conversion(events: DataFrame) -> DataFrame:
    """Count searches, users, sessions and sessions with a later purchase for each search term."""
    searches = events.filter(
        is_event_type("page_view") & col("page_url").startswith("/search?q=")
    )
    searches = searches.withColumn("term", search_term()).dropna(subset="term")
    return (
        join_session(searches, events, last_purchase=last_of("purchase"))
        .groupBy("term", *SESSION_KEY)
        .agg(count("*").alias("searches"), F.max(_purchase_follows()).alias("bought"))
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            count_distinct("user_id").alias("users"),
            count("*").alias("sessions"),
            count_if("bought").alias("converting_sessions"),
        )
    )


def abandoned_carts(
    events: DataFrame, recovery_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Return abandoned-cart sessions and the user's next purchase within ``recovery_seconds``."""
    cart_adds = join_session(
        events.filter(is_event_type("add_to_cart")),
        events,
        last_purchase=last_of("purchase"),
    )
    carts = cart_adds.filter(~_purchase_follows()).groupBy(*SESSION_KEY)
    carts = carts.agg(
        count("*").alias("open_adds"), F.max(event_position("page_url")).alias("last")
    )
    later_sessions = earlier(
        Window.partitionBy("user_id").orderBy(desc("session_start"))
    )
    next_purchases = aggregate_session_totals(
        events, bought_at=first_time_of("purchase")
    ).select(
        *SESSION_KEY, F.min("bought_at").over(later_sessions).alias("next_purchase")
    )
    is_recovered = seconds_between("last.event_ts", "next_purchase") <= recovery_seconds
    return carts.join(next_purchases, list(SESSION_KEY)).select(
        *SESSION_KEY,
        "open_adds",
        col("last.event_ts").alias("last_add_ts"),
        col("last.page_url").alias("last_add_page"),
        when(is_recovered, col("next_purchase")).alias("recovered_ts"),
    )


def purchase_attribution(
    events: DataFrame, lookback_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Attribute purchases to the entry sections of the buyer's recent sessions.

    Sessions start more than the inactivity gap apart, so a user has at most 336 in a week.
    """
    slots = build_session_slots(
        events, entry=Measure(F.min, event_position("page_url"))
    )
    touch = struct("session_start", section().alias("entry_section"))
    user_window = Window.partitionBy("user_id").orderBy(epoch_seconds("session_start"))
    recent_touches = collect_list(touch).over(
        user_window.rangeBetween(-lookback_seconds, 0)
    )
    sessions = slots.filter("opens").withColumn("page_url", col("entry.page_url"))
    sessions = sessions.select(*SESSION_KEY, sort_array(recent_touches).alias("recent"))

    def is_eligible(touch: Column) -> Column:
        age = seconds_between(touch["session_start"], "event_ts")
        return (age <= lookback_seconds) | (
            touch["session_start"] == col("session_start")
        )

    purchases = join_session(events.filter(is_event_type("purchase")), events)
    purchases = purchases.groupBy(*SESSION_KEY, "event_ts").agg(
        count("*").alias("purchases")
    )
    touches = (
        purchases.join(sessions, list(SESSION_KEY))
        .select(
            "purchases",
            F.filter("recent", is_eligible)["entry_section"].alias("sections"),
        )
        .withColumn("touches", size("sections"))
        .select(
            "purchases",
            "touches",
            posexplode("sections").alias("index", "entry_section"),
        )
    )
    return touches.groupBy("entry_section").agg(
        sum_if(col("index") == 0, "purchases").alias("first_touch_purchases"),
        sum_if(col("index") == col("touches") - 1, "purchases").alias(
            "last_touch_purchases"
        ),
        F.sum(col("purchases") / col("touches")).alias("linear_purchases"),
    )


def click_attribution(events: DataFrame) -> DataFrame:
    """Return each dated purchase with the user's click count and last click within the lookback.

    A range join would pair every purchase of a high-volume account with every one of its clicks.
    Instead, a click increments a running count when it happens and decrements it when it expires.
    Time is split into blocks of the lookback's length, and clicks are replicated to the next block.
    """
    filtered = events.filter(has_event_time() & is_event_type("click", "purchase"))
    filtered = filtered.withColumn("second", epoch_seconds("event_ts"))
    per_second = filtered.groupBy("user_id", "second").agg(
        count_if(is_event_type("click")).alias("clicks"),
        F.max(when(is_event_type("click"), event_position("page_url"))).alias("click"),
        F.max(is_event_type("purchase")).alias("buys"),
    )
    second = col("second")
    clicks = col("clicks")
    click = col("click")
    block = floor(second / CLICK_LOOKBACK_SECONDS)
    expiry = second + CLICK_LOOKBACK_SECONDS + 1
    deltas = stack(
        lit(3),
        *(block, second, clicks, click, col("buys")),
        *(block + 1, second, clicks, click, lit(False)),
        *(block + 1, expiry, -clicks, lit(None), lit(False)),
    ).alias("block", "second", "change", "click", "buys")
    running_window = Window.partitionBy("user_id", "block").orderBy("second")
    recent_clicks = F.sum("change").over(running_window)
    latest_click = when(recent_clicks > 0, F.max("click").over(running_window))
    click_stats = (
        per_second.select("user_id", deltas)
        .withColumns({"recent_clicks": recent_clicks, "latest": latest_click})
        .filter("buys")
    )
    return skew_join(
        filtered.filter(is_event_type("purchase")), click_stats, ["user_id", "second"]
    ).select(
        col("event_id").alias("purchase_id"),
        "user_id",
        col("event_ts").alias("purchase_ts"),
        "recent_clicks",
        col("latest.event_id").alias("last_click_id"),
        col("latest.page_url").alias("last_click_page"),
    )


def _purchase_follows() -> Column:
    return coalesce(event_position() < col("last_purchase"), lit(False))
