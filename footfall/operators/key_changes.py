"""Detect session keys that a late batch renumbers, splits or merges, for consumers storing them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, struct

from footfall.operators.sessions import with_session_key
from footfall.operators.skew import filter_by_keys
from footfall.operators.timelines import apply_per_user
from footfall.workspace import materialize

_SESSIONIZATION_COLUMNS = ("event_id", "event_ts", "user_id")


def find_changed_session_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Count events per ``old_key`` and ``new_key`` for sessions in which any event changes key.

    Both inputs hold one row per event id, and the earlier version of an event takes precedence.
    Only the users who gain or lose an event are sessionized.
    """
    stored = stored.select(*_SESSIONIZATION_COLUMNS)
    version = struct(*_SESSIONIZATION_COLUMNS[1:])
    stored_versions = stored.select("event_id", version.alias("beaten"))
    upserts = batch.select(*_SESSIONIZATION_COLUMNS).join(
        stored_versions, "event_id", "left"
    )
    upserts = materialize(upserts.filter(isnull("beaten") | (version < col("beaten"))))
    affected_users = upserts.select(
        explode(array("user_id", "beaten.user_id")).alias("user_id")
    )
    old_events = materialize(filter_by_keys(stored, affected_users, "user_id"))
    new_events = old_events.join(upserts, "event_id", "left_anti").unionByName(
        upserts.drop("beaten")
    )

    old_keys = _assign_session_keys(old_events, "old_key")
    new_keys = _assign_session_keys(new_events, "new_key")
    has_changed = F.max(col("old_key") != col("new_key")).over(
        Window.partitionBy("old_key")
    )
    return (
        old_keys.join(new_keys, "event_id")
        .groupBy("old_key", "new_key")
        .agg(count("*").alias("shared_events"))
        .withColumn("changed", has_changed)
        .filter("changed")
        .join(
            old_keys.groupBy("old_key").agg(F.min("event_ts").alias("old_start")),
            "old_key",
        )
        .join(
            new_keys.groupBy("new_key").agg(F.min("event_ts").alias("new_start")),
            "new_key",
        )
        .select("old_key", "new_key", "shared_events", "old_start", "new_start")
    )


def _assign_session_keys(events: DataFrame, key_col: str) -> DataFrame:
    keyed = with_session_key(
        apply_per_user(events, lambda users: users.with_session_number())
    )
    return materialize(
        keyed.select("event_id", "event_ts", keyed.derived_session_key.alias(key_col))
    )
