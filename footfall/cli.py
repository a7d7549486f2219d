"""Command-line interface with one subcommand per job, so that any scheduler can run them.

The warehouse password is read from the environment variable ``WAREHOUSE_PASSWORD``, because
arguments show up in process lists and scheduler logs.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from footfall import workspace
from footfall.functions.times import date_range
from footfall.operators.cleaning import CleaningRules
from footfall.plans import incremental, loading
from footfall.plans.backfill import backfill
from footfall.plans.daily_run import StageError, Zones, run_daily
from footfall.plans.gate import QualityError, check_silver, check_warehouse
from footfall.plans.gold import run_analytics
from footfall.plans.retention import expire_events, expired_before
from footfall.plans.silver import run_cleaning
from footfall.queries.catalog import find_queries
from footfall.schemas import FUNNEL_STAGES, SESSION_GAP_SECONDS
from footfall.session import build_session
from footfall.sources.lake import gold_tables, incremental_gold_tables, silver_table
from footfall.sources.landing import archive_closed_days, read_landed, stream_landed
from footfall.sources.warehouse import Warehouse
from footfall.streaming.ingest import start_cleaning_stream
from footfall.streaming.session_log import SessionLog
from footfall.streaming.sessions import start_sessions

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "WAREHOUSE_PASSWORD"

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code, which is 1 if a stage or the quality gate fails."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(f"footfall {arguments.command}")
    log.info("intermediate results go to %s", workspace.get_run_folder(spark))
    try:
        arguments.run(spark, arguments)
    except (StageError, QualityError):
        log.exception("%s failed", arguments.command)
        return 1
    finally:
        workspace.release(spark)
    return 0


def _clean(spark: SparkSession, arguments: Arguments) -> None:
    """Validate and deduplicate raw JSON events and write them to silver."""
    run_cleaning(spark, arguments.bronze, arguments.silver, _build_rules(arguments))


def _sessionize(spark: SparkSession, arguments: Arguments) -> None:
    """Build the gold session and daily tables from silver."""
    run_analytics(spark, arguments.silver, arguments.gold, arguments.gap_seconds)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the warehouse fact tables with the gold tables."""
    loading.run_load(spark, arguments.gold, _build_warehouse(arguments))


def _validate(spark: SparkSession, arguments: Arguments) -> None:
    """Run data quality checks on the warehouse."""
    check_warehouse(
        spark, _build_warehouse(arguments), enforce=not arguments.report_only
    )


def _validate_silver(spark: SparkSession, arguments: Arguments) -> None:
    """Run data quality checks on silver."""
    events_df = silver_table(spark, arguments.silver).require().read()
    check_silver(events_df, enforce=not arguments.report_only)


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run the daily pipeline: clean, sessionize, load and validate."""
    run_daily(
        spark,
        Zones(arguments.bronze, arguments.silver, arguments.gold),
        _build_warehouse(arguments),
        enforce=not arguments.report_only,
        progress_path=arguments.progress,
        rules=_build_rules(arguments),
        gap_seconds=arguments.gap_seconds,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill gold for a date range."""
    silver = silver_table(spark, arguments.silver).require()
    if arguments.first < (cutoff := expired_before(silver) or date.min):
        raise ValueError(f"the events before {cutoff} have expired")
    gold = gold_tables(spark, arguments.gold)
    backfill(
        silver.read(), gold, arguments.first, arguments.last, arguments.gap_seconds
    )


def _load_days(spark: SparkSession, arguments: Arguments) -> None:
    """Load a date range from gold into the warehouse."""
    gold = gold_tables(spark, arguments.gold)
    dates = date_range(arguments.first, arguments.last)
    loading.load_days(gold, _get_fact_tables(spark, arguments), dates)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Load a range of landing dates into silver, incremental gold and the optional warehouse."""
    incremental.run_incremental(
        read_landed(
            spark, arguments.bronze, date_range(arguments.first, arguments.last)
        ),
        silver_table(spark, arguments.silver),
        incremental_gold_tables(spark, arguments.gold),
        _get_fact_tables(spark, arguments),
        _build_rules(arguments),
    )
    if arguments.jdbc_url:
        _validate(spark, arguments)


def _erase(spark: SparkSession, arguments: Arguments) -> None:
    """Delete the given users' events from silver, incremental gold and the optional warehouse."""
    users_df = spark.read.text(arguments.users).toDF("user_id").filter("user_id <> ''")
    silver = silver_table(spark, arguments.silver).require()
    gold = [table.require() for table in incremental_gold_tables(spark, arguments.gold)]
    incremental.erase_users(users_df, silver, *gold, _get_fact_tables(spark, arguments))


def _expire(spark: SparkSession, arguments: Arguments) -> None:
    """Update gold, then delete sessions that end before the cutoff date from silver."""
    _sessionize(spark, arguments)
    expire_events(
        silver_table(spark, arguments.silver), arguments.cutoff, arguments.gap_seconds
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files that late-arriving events add to silver's hourly partitions."""
    partitions = silver_table(spark, arguments.silver).require().compact()
    log.info("compacted %d partitions", len(partitions))


def _archive(spark: SparkSession, arguments: Arguments) -> None:
    """Archive past landing dates by copying their small files into a few large ones."""
    archive_closed_days(spark, arguments.bronze)


def _stream_clean(spark: SparkSession, arguments: Arguments) -> None:
    """Clean raw files as they arrive and append their events to silver."""
    raw_df = stream_landed(spark, arguments.bronze)
    silver = silver_table(spark, arguments.silver)
    rules = _build_rules(arguments)
    query = start_cleaning_stream(
        raw_df, silver, arguments.checkpoint, arguments.interval, rules
    )
    query.awaitTermination()


def _stream_sessions(spark: SparkSession, arguments: Arguments) -> None:
    """Update sessions and daily metrics by streaming the silver table written by stream-clean."""
    silver = silver_table(spark, arguments.silver).require()
    events_df = spark.readStream.schema(silver.schema).parquet(silver.path)
    session_log = SessionLog(spark, f"{arguments.gold}/session_log")
    daily = incremental_gold_tables(spark, arguments.gold).daily_metrics
    query = start_sessions(
        events_df, session_log, arguments.checkpoint, arguments.interval, daily
    )
    query.awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query and either show its first rows or write the full result."""
    result_df = find_queries()[arguments.name](spark, arguments.tables)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _build_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(
        arguments.jdbc_url, arguments.db_user, os.environ.get(PASSWORD_ENV_VAR)
    )


def _get_fact_tables(
    spark: SparkSession, arguments: Arguments
) -> loading.FactTables | None:
    return (
        loading.sql_fact_tables(spark, _build_warehouse(arguments))
        if arguments.jdbc_url
        else None
    )


def _build_rules(arguments: Arguments) -> CleaningRules:
    return CleaningRules(
        tuple(arguments.event_types), not arguments.drop_undated, arguments.mend
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    date_opt = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    bool_opt = {"action": "store_true"}
    options = {
        "--bronze": {"help": "folder of the landed JSON files"},
        "--silver": {"help": "folder of the cleaned events"},
        "--gold": {"help": "folder of the session and daily tables"},
        "--jdbc-url": {"help": "address of the warehouse"},
        "--db-user": {
            "help": f"warehouse user; the password is taken from {PASSWORD_ENV_VAR}"
        },
        "--event-types": {
            "nargs": "+",
            "default": FUNNEL_STAGES,
            "help": "the types to accept",
        },
        "--drop-undated": {**bool_opt, "help": "drop events whose time cannot be read"},
        "--mend": {
            **bool_opt,
            "help": "first put right types and times that are spelled otherwise",
        },
        "--gap-seconds": {
            "type": int,
            "default": SESSION_GAP_SECONDS,
            "help": "inactivity gap",
        },
        "--report-only": {**bool_opt, "help": "do not fail on a failed check"},
        "--progress": {
            "help": "folder of this one run; a restart skips the stages noted there"
        },
        "--first": {**date_opt, "help": "first date, included"},
        "--last": {**date_opt, "help": "last date, included"},
        "--cutoff": {**date_opt, "help": "first date whose sessions stay"},
        "--users": {"help": "text file with one user id on each line"},
        "--checkpoint": {"help": "folder of the stream's progress and state"},
        "--interval": {
            "help": "run every interval, such as '1 minute'; else catch up and stop"
        },
        "--tables": {"help": "folder of the input tables"},
        "--output": {"help": "new folder for the result, as Parquet"},
        "name": {
            "choices": sorted(find_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="footfall", description="Visitor analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in required:
            subparser.add_argument(flag, required=True, **options[flag])
        for flag in optional:
            subparser.add_argument(flag, **options[flag])

    zone_flags = ["--bronze", "--silver", "--gold"]
    date_flags = ["--first", "--last"]
    rule_flags = ["--event-types", "--drop-undated", "--mend"]
    quality_flags = ["--db-user", "--report-only"]
    add_command("clean", _clean, ["--bronze", "--silver"], rule_flags)
    add_command("sessionize", _sessionize, ["--silver", "--gold"], ["--gap-seconds"])
    add_command("load", _load, ["--gold", "--jdbc-url"], ["--db-user"])
    add_command("validate", _validate, ["--jdbc-url"], quality_flags)
    add_command("validate-silver", _validate_silver, ["--silver"], ["--report-only"])
    add_command(
        "run",
        _run,
        [*zone_flags, "--jdbc-url"],
        [*quality_flags, *rule_flags, "--gap-seconds", "--progress"],
    )
    add_command(
        "backfill", _backfill, ["--silver", "--gold", *date_flags], ["--gap-seconds"]
    )
    add_command(
        "load-days", _load_days, ["--gold", "--jdbc-url", *date_flags], ["--db-user"]
    )
    add_command(
        "refresh",
        _refresh,
        [*zone_flags, *date_flags],
        ["--jdbc-url", *quality_flags, *rule_flags],
    )
    add_command(
        "erase", _erase, ["--silver", "--gold", "--users"], ["--jdbc-url", "--db-user"]
    )
    add_command(
        "expire", _expire, ["--silver", "--gold", "--cutoff"], ["--gap-seconds"]
    )
    add_command("compact", _compact, ["--silver"])
    add_command("archive", _archive, ["--bronze"])
    add_command(
        "stream-clean",
        _stream_clean,
        [*zone_flags[:2], "--checkpoint"],
        ["--interval", *rule_flags],
    )
    add_command(
        "stream-sessions",
        _stream_sessions,
        ["--silver", "--gold", "--checkpoint"],
        ["--interval"],
    )
    add_command("query", _query, ["--tables"], ["name", "--output"])
    return parser
