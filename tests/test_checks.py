"""Tests for the declarative data quality checks and their null handling."""

from footfall.operators import checks
from footfall.schemas import LONG, STRING, build_schema
from tests.support import make_dataframe, rows

STOCK_SCHEMA = build_schema(name=STRING, ordered=LONG, sent=LONG, returned=LONG)


def test_counts_violations_per_rule(spark):
    records = [
        ("kite", 3, 3, 0),
        ("kite", None, 9, 10),
        ("Kite", 0, 1, None),
        (None, 5, None, 7),
    ]
    df = make_dataframe(
        spark,
        [dict(zip(STOCK_SCHEMA.names, record)) for record in records],
        STOCK_SCHEMA,
    )
    rules = {
        "incomplete": checks.is_any_null("name", "ordered"),
        "unknown": checks.is_not_one_of("name", ["kite", "ball"]),
        "too_few": checks.is_out_of_range("ordered", least=1),
        "too_many": checks.is_out_of_range("sent", least=0, most=3),
        "growing": checks.has_increase("ordered", "sent", "returned"),
    }
    report_df = checks.report(
        checks.count_violations(df, rules),
        checks.count_duplicate_keys(df, "same_name", ["name"]),
        checks.count_duplicate_keys(df, "same_order", ["name", "ordered"]),
    )
    assert rows(report_df) == [
        ("growing", 2, False),
        ("incomplete", 2, False),
        ("same_name", 1, False),
        ("same_order", 0, True),
        ("too_few", 2, False),
        ("too_many", 2, False),
        ("unknown", 2, False),
    ]
