"""Tests for timestamp, URL and JSON line functions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from footfall.functions import times, urls
from footfall.schemas import STRING, build_schema
from tests.support import at, make_dataframe, rows


def evaluate_expression(spark, expression, values):
    df = make_dataframe(
        spark, [{"page_url": value} for value in values], build_schema(page_url=STRING)
    )
    return dict(df.select("page_url", expression).collect())


def test_parse_event_time_accepts_only_canonical_format(spark):
    expected = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29T10:00:00Z": None,
        "2025-03-09T24:00:00Z": None,
        "2025-03-09T10:00:60Z": None,
        "2025-03-09T10:00:00.5Z": None,
        "2025-03-09T10:00:00+00:00": None,
        "2025-03-09 10:00:00Z": None,
        "2025-03-09T10:00:00Z\n": None,
        "0000-01-01T00:00:00Z": None,
        "": None,
    }
    assert (
        evaluate_expression(spark, times.parse_event_time("page_url"), expected)
        == expected
    )


def test_normalize_event_time_converts_unambiguous_formats(spark):
    expected = {
        "2025-03-09T02:30:00.999Z": "2025-03-09T02:30:00Z",
        " 2025-03-09 02:30:00 ": "2025-03-09T02:30:00Z",
        "2025-03-09T01:00:00+02:00": "2025-03-08T23:00:00Z",
        "2025-03-09T01:00:00-03:30": "2025-03-09T04:30:00Z",
        "1741487400250": "2025-03-09T02:30:00Z",
        "2025-03-09T01:00:00+25:00": None,
        "2025-02-30 10:00:00": None,
        "2025-03-09": None,
        "20250309": None,
        "": None,
    }
    assert (
        evaluate_expression(spark, times.normalize_event_time("page_url"), expected)
        == expected
    )


def test_time_arithmetic_ignores_daylight_saving_time(spark):
    before_dst = times.time_literal(at("03-09 01:59"))
    in_dst_gap = times.time_literal(at("03-09 02:30"))
    result_df = spark.range(1).select(
        times.seconds_between(before_dst, in_dst_gap),
        times.add_seconds(before_dst, 1_860),
        times.floor_time(in_dst_gap, 3_600),
        times.hour_label(in_dst_gap),
        times.week_start(in_dst_gap),
    )
    assert rows(result_df) == [
        (1_860, at("03-09 02:30"), at("03-09 02:00"), "02", date(2025, 3, 3))
    ]


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (
            urls.section,
            {"/cart?x": "cart", "/guide/1": "guide", "/Home": "other", None: "other"},
        ),
        (
            urls.product_id,
            {"/product/007?a": "007", "/product/x": None, " /product/1": None},
        ),
        (
            urls.category,
            {"/category/crêpes/2": "crêpes", "/category/a b": "a", "/category/": None},
        ),
        (
            urls.bare_path,
            {"https://shop.example/Cart/?a#b": "/cart", "/home ": "/home"},
        ),
        (
            urls.search_term,
            {
                "/search?q=+RED++Kite+&page=2": "red kite",
                "/search?q=CAF%C3%89#top": "café",
                "/search?q=1%2B1": "1+1",
                "/search?q=%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
                "/search?q=%C3": None,
                "/search?q=50%": None,
                "/search?q=%20": None,
                "/search?x=1&q=kite": None,
            },
        ),
    ],
)
def test_extracts_url_components(spark, part, expected):
    assert evaluate_expression(spark, part(), expected) == expected
