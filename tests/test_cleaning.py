"""Tests for ingestion, validation and deduplication. The malformed records are synthetic."""

import gzip
import json
import logging
import re
from datetime import date

import pytest

from footfall.operators import cleaning
from footfall.schemas import DELIVERY_SCHEMA, EVENT_FIELDS
from footfall.sources import inputs
from tests.support import assert_same_rows, at, make_event, make_dataframe, rows


def test_drops_invalid_deliveries_and_keeps_valid_edge_cases(spark):
    valid_events = [
        make_event("", "03-01 10:00", event_id=""),
        make_event("ann", None),
        make_event("ann", "03-01 10:00", page=None),
    ]
    invalid_events = [
        make_event(None, "03-01 10:00"),
        make_event("ann", "03-01 10:00", event_id=None),
        make_event("ann", "03-01 10:00", timestamp=None),
        *[
            make_event("ann", "03-01 10:00", event_type)
            for event_type in (None, "CLICK", "click ", "scroll")
        ],
    ]
    assert_same_rows(
        cleaning.clean(
            make_dataframe(spark, valid_events + invalid_events, DELIVERY_SCHEMA)
        ),
        make_dataframe(spark, valid_events),
    )


def test_repaired_event_is_deduplicated_against_original(spark):
    original = make_event("ann", "03-01 10:00", "click")
    unrepairable = make_event("bo", None)
    malformed = {
        **original,
        "event_type": " Click",
        "timestamp": "2025-03-01T11:00:00+01:00",
    }
    for events in ([malformed], [malformed, original]):
        deliveries_df = make_dataframe(spark, [*events, unrepairable], DELIVERY_SCHEMA)
        cleaned_df = cleaning.clean(deliveries_df, cleaning.CleaningRules(mend=True))
        assert_same_rows(cleaned_df, make_dataframe(spark, [original, unrepairable]))


def test_deduplication_keeps_lowest_sorting_valid_row_regardless_of_input_order(spark):
    expected = [
        make_event("zoe", "03-01 10:00", event_id="earlier"),
        make_event("ann", None, event_id="unreadable"),
        make_event("ann", "03-01 10:00", page=None, event_id="tied"),
    ]
    duplicates = [
        make_event("ann", "03-01 10:01", event_id="earlier"),
        make_event("ann", "03-01 09:00", "scroll", event_id="earlier"),
        make_event("ann", "03-01 10:00", event_id="unreadable"),
        make_event("ann", "03-01 10:00", page="", event_id="tied"),
    ]
    for events in (expected + duplicates, duplicates + expected * 2):
        assert_same_rows(
            cleaning.clean(make_dataframe(spark, events, DELIVERY_SCHEMA)),
            make_dataframe(spark, expected),
        )


def test_cleaned_and_rejected_rows_reconcile_with_input(
    spark, odd_dir, several_partitions
):
    deliveries_df = inputs.raw_events(spark, odd_dir).repartition(5, "landed_at")
    cleaned_df = cleaning.clean(deliveries_df)
    rejected_df = cleaning.rejected(deliveries_df)
    combined_df = cleaned_df.select(*EVENT_FIELDS).union(
        rejected_df.select(*EVENT_FIELDS)
    )
    assert_same_rows(combined_df, deliveries_df.select(*EVENT_FIELDS))
