"""Apply user data erasure requests across all storage zones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    date_sub,
    explode,
    isnull,
)

from footfall.functions.json_lines import strings_in, text_fields
from footfall.functions.times import date_literal, is_in_dates
from footfall.operators.daily import daily_metrics
from footfall.operators.sessions import session_facts
from footfall.operators.skew import filter_by_keys, skew_join
from footfall.plans.loading import FactTables
from footfall.schemas import STRING, build_schema
from footfall.sources.lake import GoldTables, ParquetTable
from footfall.workspace import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredZones:
    """All raw and derived tables that contain user data."""

    lines: ParquetTable
    deliveries: ParquetTable
    silver: ParquetTable
    gold: GoldTables
    facts: FactTables


def apply_erasure_requests(requests: DataFrame, zones: StoredZones) -> None:
    """Delete the rows of each non-empty ``user_id`` in ``requests`` and correct the daily metrics.

    A raw line is deleted if it references the user anywhere, even if it is corrupt. Dates still in
    silver are recomputed; older metrics contain no user IDs and are kept. Silver determines the
    affected dates, so it is updated last, which lets a rerun complete an interrupted job.
    """
    with Scratch(requests.sparkSession) as scratch:
        users = scratch.keep(
            requests.filter(col("user_id") != "").select("user_id").distinct()
        )
        _correct_daily_metrics(users, zones, scratch)
        zones.lines.remove(
            scratch.keep(_find_lines_with_users(zones.lines.read(), users))
        )
        for table in (
            zones.facts.sessions,
            zones.gold.sessions,
            zones.deliveries,
            zones.silver,
        ):
            table.remove(users)


def _correct_daily_metrics(
    users: DataFrame, zones: StoredZones, scratch: Scratch
) -> None:
    events = zones.silver.read()
    days = filter_by_keys(events, users, "user_id").agg(collect_set("dt")).first()[0]
    if not days:
        return
    events = events.filter(col("dt") >= date_sub(date_literal(min(days)), 1))
    retained_sessions = session_facts(
        skew_join(events, users, ["user_id"], "left_anti")
    )
    corrected_metrics = scratch.keep(
        daily_metrics(retained_sessions).filter(is_in_dates("dt", days))
    )
    for table in (zones.facts.daily_metrics, zones.gold.daily_metrics):
        table.replace_days(corrected_metrics, days)
    log.info("corrected the figures of %d days", len(days))


def _find_lines_with_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    line = col("line")
    record = explode(array(text_fields(line, build_schema(user_id=STRING)))).alias(
        "record"
    )
    candidate_ids = array_append(
        strings_in(line, isnull("record")), col("record.user_id")
    )
    candidates = lines.select(line, record).select(
        line, explode(candidate_ids).alias("user_id")
    )
    return filter_by_keys(candidates, users, "user_id").select(line).distinct()
