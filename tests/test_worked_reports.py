"""Tests that reports match hand-calculated results for a four-session dataset."""

from datetime import date

import pytest

from footfall.queries import commerce, funnels, navigation, sessions, users
from tests.support import assert_same_rows, at, make_event, write_inputs

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)
EVENTS = [
    make_event("ann", "03-03 10:00", page="/home"),
    make_event("ann", "03-03 10:01", page="/product/1"),
    make_event("ann", "03-03 10:02", "click", "/product/1"),
    make_event("ann", "03-03 10:03", "add_to_cart", "/product/1"),
    make_event("bo", "03-03 10:02", page="/home"),
    make_event("ann", "03-04 08:58", page="/product/1"),
    make_event("ann", "03-04 08:59", page="/cart"),
    make_event("ann", "03-04 09:02", "purchase", "/checkout"),
    make_event("bo", "03-10 12:00", "click", "/home"),
    make_event("cy", None, "purchase"),
]
EXPECTED_REPORT_ROWS = {
    funnels.funnel_drop_off: [
        (MONDAY, 1, "page_view", 2, None, None, 1.0),
        (MONDAY, 2, "click", 1, 1, 0.5, 0.5),
        (MONDAY, 3, "add_to_cart", 1, 0, 1.0, 0.5),
        (MONDAY, 4, "purchase", 0, 1, 0.0, 0.0),
        (TUESDAY, 1, "page_view", 1, None, None, 1.0),
        (TUESDAY, 2, "click", 0, 1, 0.0, 0.0),
        (TUESDAY, 3, "add_to_cart", 0, 0, 0.0, 0.0),
        (TUESDAY, 4, "purchase", 1, -1, 0.0, 1.0),
        (NEXT_MONDAY, 1, "page_view", 0, None, None, 0.0),
        (NEXT_MONDAY, 2, "click", 1, -1, 0.0, 0.0),
        (NEXT_MONDAY, 3, "add_to_cart", 0, 1, 0.0, 0.0),
        (NEXT_MONDAY, 4, "purchase", 0, 0, 0.0, 0.0),
    ],
    funnels.ordered_session_funnel: [
        (MONDAY, 2, 2, 1, 1, 0, None),
        (TUESDAY, 1, 1, 0, 0, 0, None),
        (NEXT_MONDAY, 1, 0, 0, 0, 0, None),
    ],
    navigation.page_dwell_time: [
        ("/cart", 1, 0, None, None),
        ("/home", 2, 1, 60.0, 60),
        ("/product/1", 2, 1, 60.0, 60),
    ],
    navigation.entry_exit_pages: [
        ("/cart", 1, 0, 1, 0, 0.0, 0),
        ("/home", 2, 2, 1, 1, 0.5, 0),
        ("/product/1", 2, 1, 1, 0, 0.0, 1),
    ],
    navigation.top_paths_to_purchase: [(1, "product>cart", 1, 1.0)],
    commerce.purchase_attribution: [("home", 1, 0, 0.5), ("product", 0, 1, 0.5)],
    commerce.abandoned_carts: [
        (
            "ann",
            at("03-03 10:00"),
            1,
            at("03-03 10:03"),
            "/product/1",
            at("03-04 09:02"),
        ),
    ],
    users.weekly_retention_cohorts: [
        (MONDAY, 0, 2, 2, 1, 1.0),
        (MONDAY, 1, 2, 1, 0, 0.5),
    ],
    sessions.concurrent_sessions: [
        (at("03-03 10:00"), 2, 2, at("03-03 10:02")),
        (at("03-04 08:00"), 1, 1, at("03-04 08:58")),
        (at("03-04 09:00"), 1, 1, at("03-04 09:00")),
        (at("03-10 12:00"), 1, 1, at("03-10 12:00")),
    ],
}


@pytest.mark.parametrize(
    "query", list(EXPECTED_REPORT_ROWS), ids=lambda query: query.__name__
)
def test_report_matches_hand_calculated_results(spark, tmp_path, query):
    input_dir = write_inputs(tmp_path, processed_events=EVENTS)
    assert_same_rows(query(spark, input_dir), EXPECTED_REPORT_ROWS[query])
