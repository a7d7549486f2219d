"""Session metrics that can be partially aggregated and then merged."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall.functions.events import is_event_type, event_position


class Measure(NamedTuple):
    """An aggregate over the events of a session.

    ``combine`` may be applied to ``value`` over subsets of the events and again over the partial
    results, so it must be a mergeable aggregate such as ``F.min``, ``F.max`` or ``F.sum``.
    """

    combine: Callable[[Column | str], Column]
    value: Column

    def over_events(self) -> Column:
        """Return the aggregate expression over event rows."""
        return self.combine(self.value)


def count_of(*event_types: str) -> Measure:
    """Count events of the given types, or all events if no types are given."""
    return Measure(
        F.sum, is_event_type(*event_types).cast("int") if event_types else lit(1)
    )


def any_of(event_type: str) -> Measure:
    """Return whether any event has the given type."""
    return Measure(F.max, is_event_type(event_type))


def first_of(event_type: str) -> Measure:
    """Return the sort key of the first event of the given type."""
    return Measure(F.min, when(is_event_type(event_type), event_position()))


def last_of(event_type: str) -> Measure:
    """Return the sort key of the last event of the given type."""
    return Measure(F.max, when(is_event_type(event_type), event_position()))


def first_time_of(event_type: str) -> Measure:
    """Return the timestamp of the first event of the given type."""
    return Measure(F.min, when(is_event_type(event_type), col("event_ts")))


def last_time() -> Measure:
    """Return the timestamp of the last event."""
    return Measure(F.max, col("event_ts"))
