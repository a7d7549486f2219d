"""The unit of incremental processing: (user, day) pairs that changed events can affect."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, to_date, year

from footfall.functions.events import has_event_time
from footfall.functions.times import days_spanned, is_in_dates, add_seconds
from footfall.workspace import Scratch

# Reads the events for the given days without listing or scanning the rest of the table.
# The result may also include events from other days.
DayReader = Callable[[Collection[date]], DataFrame]


@dataclass(frozen=True)
class UserDays:
    """``(user_id, dt)`` pairs, along with their distinct days for partition pruning."""

    pairs: DataFrame
    days: frozenset[date]

    @classmethod
    def around(
        cls, events: DataFrame, from_seconds: int, to_seconds: int, scratch: Scratch
    ) -> "UserDays":
        """Return the user-days spanned by the given offsets from each dated event's timestamp."""
        bounds = [
            add_seconds("event_ts", offset) for offset in (from_seconds, to_seconds)
        ]
        pairs = (
            events.filter(has_event_time())
            .select("user_id", explode(days_spanned(*bounds)).alias("dt"))
            .filter(year("dt").between(date.min.year, date.max.year))
        )
        pairs, metrics = scratch.keep_measured(pairs.distinct(), days=collect_set("dt"))
        return cls(pairs, frozenset(metrics["days"]))

    def plus(self, pairs: DataFrame, days: Collection[date]) -> "UserDays":
        """Return the union of these user-days and the given ones."""
        return UserDays(self.pairs.unionByName(pairs), self.days.union(days))

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``(user_id, dt)`` matches one of the pairs."""
        pruned = df.filter(is_in_dates("dt", self.days))
        return pruned.join(self.pairs, ["user_id", "dt"], "left_semi")

    def overlapping(self, sessions: DataFrame) -> DataFrame:
        """Filter ``sessions`` to those that overlap any of these user-days."""
        user = col("touched_user")
        day = col("touched_day")
        overlaps = (user == col("user_id")) & day.between(
            col("dt"), to_date("session_end")
        )
        return sessions.join(
            self.pairs.toDF("touched_user", "touched_day"), overlaps, "left_semi"
        )
