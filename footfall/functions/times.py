"""Arithmetic on UTC times that never consults the session's time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    hour,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    to_date,
    transform,
    translate,
    trim,
    trunc,
    unix_date,
    unix_timestamp,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

# The one accepted spelling of an event time: yyyy-MM-ddTHH:mm:ssZ. There is no year 0000.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# Other clear spellings: with a space, a fraction or an offset, and milliseconds since 1970.
_LOOSE_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-](?:0\d|1[0-4]):[0-5]\d))?\z"
_MILLISECONDS_PATTERN = r"\A(\d{10})\d{3}\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_event_time(text: Column | str) -> Column:
    """The time that ``text`` spells; null for any other spelling and for impossible dates."""
    text = _to_column(text)
    return when(
        text.rlike(_EVENT_TIME_PATTERN), text.substr(1, 19).try_cast("timestamp_ntz")
    )


def normalize_event_time(text: Column | str) -> Column:
    """The accepted spelling of a time that is written in another clear way; else null.

    Fractions of a second are cut off, and a time without a zone is taken to be UTC.
    """
    text = trim(text)
    on_clock = regexp_extract(text, _LOOSE_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    offset = nullif(regexp_extract(text, _LOOSE_TIME_PATTERN, 2), lit(""))
    since_1970 = regexp_extract(text, _MILLISECONDS_PATTERN, 1).try_cast("long")
    time = coalesce(
        on_clock - offset.cast("interval hour to minute"),
        on_clock,
        from_epoch_seconds(since_1970),
    )
    return concat(translate(time.cast("string"), " ", "T"), lit("Z"))


def date_range(first: date, last: date) -> list[date]:
    """All days from ``first`` to ``last``, both included."""
    if first > last:
        raise ValueError(f"the first date {first} lies after the last date {last}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def time_literal(moment: date) -> Column:
    """A naive ``datetime``, or the midnight that starts a ``date``, as a constant."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """A date of any year as a constant."""
    return lit(day.isoformat()).cast("date")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Whether a date column holds one of these days."""
    listed = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{column} IN ({listed})") if listed else lit(False)


def epoch_seconds(time: Column | str) -> Column:
    """Whole seconds since 1970."""
    return unix_timestamp(time)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The time so many seconds after the start of 1970."""
    return add_seconds(time_literal(date(1970, 1, 1)), _to_column(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """``time`` moved by a number of seconds, which may be negative."""
    return _to_column(time) + lit(seconds).cast("interval second")


def floor_time(time: Column | str, width_seconds: int) -> Column:
    """The start of the period of ``width_seconds``, counted from 1970, that holds ``time``."""
    return add_seconds(time, -pmod(epoch_seconds(time), lit(width_seconds)))


def hour_label(time: Column | str) -> Column:
    """The hour of the day as two digits, as it appears in folder names."""
    return lpad(hour(time).cast("string"), 2, "0")


def week_start(time: Column | str) -> Column:
    """The Monday of the week that holds a time or date."""
    return trunc(to_date(time), "week")


def days_spanned(start: Column | str, end: Column | str) -> Column:
    """The array of all dates from that of ``start`` to that of ``end``."""
    numbers = sequence(unix_date(to_date(start)), unix_date(to_date(end)))
    return transform(numbers, lambda number: date_from_unix_date(number))
