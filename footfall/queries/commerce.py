"""Product, cart, search and purchase attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import commerce
from footfall.operators.co_views import co_viewed_products
from footfall.queries import sql
from footfall.sources.inputs import processed_events


def product_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions per product at each funnel stage: view, click, add to cart and purchase."""
    return commerce.product_funnel(processed_events(spark, sf_dir))


PRODUCT_FUNNEL_SQL = f"""
    {sql.with_sessions()}
    SELECT product_id, count(DISTINCT visit) FILTER (event_type = 'page_view') AS view_sessions,
           count(DISTINCT visit) FILTER (event_type = 'click') AS click_sessions,
           count(DISTINCT visit) FILTER (event_type = 'add_to_cart') AS cart_sessions,
           count(DISTINCT visit) FILTER (event_type = 'add_to_cart' AND seq < last_purchase)
               AS purchase_sessions,
           {sql.safe_divide("cart_sessions", "view_sessions")} AS cart_rate
    FROM (SELECT *, {sql.PRODUCT} AS product_id, (user_id, session_start) AS visit
          FROM tagged JOIN sessions USING (user_id, session_start))
    WHERE product_id IS NOT NULL
    GROUP BY 1
"""


def product_co_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each product, return the five products most often viewed in the same session."""
    return co_viewed_products(processed_events(spark, sf_dir))


CO_VIEWS_SQL = f"""
    {sql.with_sessions()}, seen AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS reach
        FROM (SELECT DISTINCT user_id, session_start, {sql.PRODUCT} AS product
              FROM tagged WHERE event_type = 'page_view'))
    SELECT a.product AS product_id,
           (row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product))::INT
               AS pair_rank,
           b.product AS other_product_id, count(*) AS shared_sessions,
           count(*) / (max(a.reach) + max(b.reach) - count(*)) AS jaccard
    FROM seen a JOIN seen b USING (user_id, session_start)
    WHERE a.product <> b.product
    GROUP BY a.product, b.product QUALIFY pair_rank <= 5
"""


def abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions with an abandoned cart, and whether the user purchases within seven days."""
    return commerce.abandoned_carts(processed_events(spark, sf_dir))


ABANDONED_CARTS_SQL = f"""
    {sql.with_sessions()}, carts AS (
        SELECT user_id, session_start, count(*) AS open_adds, max(event_ts) AS last_add_ts,
               last(page_url ORDER BY seq) AS last_add_page
        FROM tagged JOIN sessions USING (user_id, session_start)
        WHERE event_type = 'add_to_cart' AND seq > coalesce(last_purchase, 0)
        GROUP BY 1, 2)
    SELECT *, (SELECT min(event_ts) FROM tagged
               WHERE event_type = 'purchase' AND tagged.user_id = carts.user_id
                 AND tagged.session_start > carts.session_start
                 AND event_ts <= last_add_ts + INTERVAL 7 DAY) AS recovered_ts
    FROM carts
"""


def purchase_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute purchases to recent sessions' entry sections: first-touch, last-touch, linear."""
    return commerce.purchase_attribution(processed_events(spark, sf_dir))


ATTRIBUTION_SQL = f"""
    {sql.with_sessions()}, entries AS (
        SELECT user_id, session_start AS began, first({sql.SECTION} ORDER BY seq) AS entry_section
        FROM tagged GROUP BY 1, 2
    ), touches AS (
        SELECT entry_section, began = min(began) OVER (PARTITION BY event_id) AS is_first,
               began = session_start AS is_last, 1 / count(*) OVER (PARTITION BY event_id) AS credit
        FROM tagged JOIN entries USING (user_id)
        WHERE event_type = 'purchase'
          AND began BETWEEN least(session_start, event_ts - INTERVAL 7 DAY) AND session_start)
    SELECT entry_section, count(*) FILTER (is_first) AS first_touch_purchases,
           count(*) FILTER (is_last) AS last_touch_purchases, sum(credit) AS linear_purchases
    FROM touches GROUP BY 1
"""


def search_term_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute search volume and conversions for each site search term."""
    return commerce.search_conversion(processed_events(spark, sf_dir))


SEARCH_CONVERSION_SQL = f"""
    {sql.with_sessions()}, searched AS (
        SELECT *, replace(regexp_extract(page_url, '^/search[?]q=([^&#]*)', 1), '+', ' ') AS typed,
               trim(regexp_replace(lower(try(url_decode(typed))), ' +', ' ', 'g'), ' ') AS term,
               (user_id, session_start) AS visit
        FROM tagged JOIN sessions USING (user_id, session_start) WHERE event_type = 'page_view')
    SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users,
           count(DISTINCT visit) AS sessions,
           count(DISTINCT visit) FILTER (seq < last_purchase) AS converting_sessions
    FROM searched
    WHERE term <> '' AND regexp_full_match(typed, '([^%]|%[0-9A-Fa-f][0-9A-Fa-f])*')
    GROUP BY 1
"""
