"""Column expressions for event rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

EVENT_ORDER = ("event_ts", "event_id")


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return col("event_type").isin(*event_types)


def has_event_time() -> Column:
    """Return whether the event timestamp was parsed successfully."""
    return col("event_ts").isNotNull()


def is_page_view() -> Column:
    """Return whether the event is a page view with a non-null URL."""
    return is_event_type("page_view") & col("page_url").isNotNull()


def event_position(*payload: Column | str) -> Column:
    """Build a struct sort key, so that ``min`` and ``max`` select the first and last event."""
    return struct(*EVENT_ORDER, *payload)
