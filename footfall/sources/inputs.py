"""Readers that load the built-in queries' input tables from a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas


def _read_parquet(
    spark: SparkSession, source_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{source_dir}/{name}.parquet")


def processed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read events cleaned by earlier runs, one row per event ID."""
    return _read_parquet(
        spark, source_dir, "processed_events", schemas.SILVER_EVENT_SCHEMA
    )


def raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read unvalidated event deliveries with their landing timestamps."""
    return _read_parquet(spark, source_dir, "raw_events", schemas.DELIVERY_SCHEMA)


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the contents of landed JSON files, one row per line."""
    return _read_parquet(
        spark, source_dir, "landing_lines", schemas.LANDING_LINE_SCHEMA
    )


def stored_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read sessions written by earlier loads."""
    return _read_parquet(
        spark, source_dir, "stored_sessions", schemas.KEYED_SESSION_SCHEMA
    )


def stored_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read daily metrics written by earlier loads."""
    return _read_parquet(
        spark, source_dir, "stored_daily_metrics", schemas.DAILY_METRICS_SCHEMA
    )


def erasure_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read user data erasure requests."""
    return _read_parquet(
        spark, source_dir, "erasure_requests", schemas.ERASURE_REQUEST_SCHEMA
    )
