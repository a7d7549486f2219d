"""JDBC access to the SQL warehouse that serves the dashboards.

Executors write directly to a staging table, which is then published in a single transaction, so
readers never see a partial load. The SQL targets PostgreSQL and Derby.
"""

import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.session import is_local
from footfall.workspace import Scratch

log = logging.getLogger(__name__)

SCRATCH_URL_SETTING = "spark.footfall.scratchWarehouse.url"

_MAX_STAGING_ATTEMPTS = 3
_DERBY_MAX_VARCHAR_LENGTH = 32_672
_OPTIONS_BY_DATABASE = {
    "postgresql": {"driver": "org.postgresql.Driver", "reWriteBatchedInserts": "true"},
    "derby": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
}
_SCRATCH_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    # Skip disk syncs, since a single-query database does not need durability.
    "derby.system.durability": "test",
    # Avoid lock escalation: parallel writers can never get a table lock and would keep retrying.
    "derby.locks.escalationThreshold": "2000000000",
}


@dataclass(frozen=True)
class Warehouse:
    """Connection and write settings for a SQL database.

    Attributes:
        max_connections: Maximum number of tasks connected to the database at once.
        table_prefix: Prefix for every table name, so deployments can share a database.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000
    table_prefix: str = ""

    @property
    def is_derby(self) -> bool:
        """Whether the database is Derby, whose SQL dialect differs in a few places."""
        return self.url.startswith("jdbc:derby:")

    @property
    def credentials(self) -> dict[str, str]:
        """The user and password, omitting unset values."""
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}

    @property
    def options(self) -> dict[str, str]:
        """Connection options for Spark's JDBC source."""
        dialect = self.url.removeprefix("jdbc:").partition(":")[0]
        return {
            "url": self.url,
            **_OPTIONS_BY_DATABASE.get(dialect, {}),
            **self.credentials,
        }

    def fact_sessions(self, spark: SparkSession) -> "SqlTable":
        """Return the warehouse copy of the gold session table."""
        return self.table(spark, "fact_sessions", schemas.KEYED_SESSION_SCHEMA)

    def fact_daily_metrics(self, spark: SparkSession) -> "SqlTable":
        """Return the warehouse copy of the gold daily metrics table."""
        return self.table(spark, "fact_daily_metrics", schemas.DAILY_METRICS_SCHEMA)

    def table(self, spark: SparkSession, name: str, schema: StructType) -> "SqlTable":
        """Return the table called ``name``, with the table prefix applied."""
        return SqlTable(spark, self, self.table_prefix + name, schema)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse for a single query.

    Uses a unique table prefix in the database configured by ``SCRATCH_URL_SETTING``. If that is
    unset, falls back to an embedded Derby database, which is visible only to its own process and
    therefore supports local sessions only.
    """
    url = spark.conf.get(SCRATCH_URL_SETTING, None)
    if url:
        return Warehouse(url, table_prefix=f"scratch_{uuid.uuid4().hex[:12]}_")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SCRATCH_URL_SETTING} to a database that all executors can reach"
        )
    properties = spark._jvm.java.lang.System.getProperties()
    for name, value in _SCRATCH_DERBY_PROPERTIES.items():
        properties.putIfAbsent(name, value)
    db_path = Scratch(spark).path("warehouse").removeprefix("file:")
    return Warehouse(f"jdbc:derby:directory:{db_path};create=true")


@dataclass(frozen=True)
class SqlTable:
    """A warehouse table with read, replace and upsert operations similar to ``ParquetTable``."""

    spark: SparkSession
    warehouse: Warehouse
    name: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return self._has_table(self.name)

    def query(self, sql: str) -> DataFrame:
        """Push ``sql`` down to the database, substituting this table's name for ``{table}``."""
        return self._fetch(dbtable=f"({sql.format(table=self.name)}) answer")

    def read(self) -> DataFrame:
        """Read the whole table in parallel, partitioned by ranges of ``dt``."""
        bounds_sql = (
            'SELECT MIN("dt") AS "first_dt", MAX("dt") AS "last_dt" FROM {table}'
        )
        min_dt, max_dt = self.query(bounds_sql).first()
        if min_dt == max_dt:
            return self._fetch(dbtable=self.name)
        return self._fetch(
            dbtable=self.name,
            partitionColumn="dt",
            lowerBound=str(min_dt),
            upperBound=str(max_dt),
            numPartitions=min(self.warehouse.max_connections, (max_dt - min_dt).days),
        )

    def replace(self, df: DataFrame, stored: bool = False) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        Pass ``stored=True`` if ``df`` is already backed by files, to skip materializing a copy.
        """
        is_derby = self.warehouse.is_derby
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._staged(df, stored) as (staging_table, row_count):
            drop_statements = [f"DROP TABLE {self.name}"] if self.exists() else []
            self._execute(*drop_statements, rename_sql.format(staging_table, self.name))
        return row_count

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Replace the rows whose ``dt`` is in ``days`` with ``df``; other days are unchanged."""
        if not self.exists():
            self.replace(df)
        elif days:
            date_literals = ", ".join(f"'{day.isoformat()}'" for day in sorted(days))
            with self._staged(df) as (staging_table, _):
                delete_sql = f'DELETE FROM {self.name} WHERE "dt" IN ({date_literals})'
                self._execute(delete_sql, self._copy_from(staging_table))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that have the same non-null ``keys``."""
        if not self.exists():
            self.replace(df)
            return
        with self._staged(df) as (staging_table, _):
            self._execute(
                *self._delete_matches(staging_table, keys),
                self._copy_from(staging_table),
            )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``."""
        if self.exists():
            keys_table = SqlTable(self.spark, self.warehouse, self.name, keys_df.schema)
            with keys_table._staged(keys_df) as (staging_table, _):
                self._execute(*self._delete_matches(staging_table, keys_df.columns))

    def _delete_matches(self, staging_table: str, keys: Sequence[str]) -> list[str]:
        join_conditions = [f'incoming."{key}" = {self.name}."{key}"' for key in keys]
        # Compare lengths too, since some databases ignore trailing spaces in string comparisons.
        join_conditions += [
            f'LENGTH(incoming."{key}") = LENGTH({self.name}."{key}")'
            for key in keys
            if self.schema[key].dataType == schemas.STRING
        ]
        return [
            f"CREATE INDEX {staging_table}_keys ON {staging_table} ({_quote_columns(keys)})",
            f"DELETE FROM {self.name} WHERE EXISTS "
            f"(SELECT 1 FROM {staging_table} incoming WHERE {' AND '.join(join_conditions)})",
        ]

    def _copy_from(self, staging_table: str) -> str:
        columns = _quote_columns(self.schema.names)
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )

    @contextmanager
    def _staged(self, df: DataFrame, stored: bool = False) -> Iterator[tuple[str, int]]:
        """Load ``df`` exactly once into a temporary staging table; yield its name and row count.

        If an executor is lost just after committing, its task is retried and inserts duplicates.
        A row count check detects this, and the load is retried with a new staging table.
        """
        with Scratch(self.spark) as scratch:
            df = df.select(*self.schema.names)
            df = df if stored else scratch.keep(df)
            expected_count = df.count()
            for _ in range(_MAX_STAGING_ATTEMPTS):
                staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
                try:
                    self._insert(df, staging_table)
                    staged_count = self.query(
                        f'SELECT COUNT(*) AS "rows" FROM {staging_table}'
                    ).first()[0]
                    if staged_count == expected_count:
                        yield staging_table, staged_count
                        return
                    log.warning(
                        "%s received %d rows instead of %d",
                        staging_table,
                        staged_count,
                        expected_count,
                    )
                finally:
                    if self._has_table(staging_table):
                        self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(f"could not stage the rows of {self.name} exactly once")

    def _insert(self, df: DataFrame, table_name: str) -> None:
        options = {
            "dbtable": table_name,
            "batchsize": self.warehouse.batch_size,
            "numPartitions": self.warehouse.max_connections,
        }
        string_columns = [
            column.name for column in self.schema if column.dataType == schemas.STRING
        ]
        if self.warehouse.is_derby and string_columns:
            # Spark would create CLOB columns, which Derby can neither compare nor group by.
            column_types = [
                f"{name} VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})"
                for name in string_columns
            ]
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.save(format="jdbc", mode="append", **self.warehouse.options, **options)

    def _fetch(self, **options: str | int) -> DataFrame:
        return self.spark.read.load(
            format="jdbc",
            preferTimestampNTZ=True,
            fetchsize=self.warehouse.batch_size,
            **self.warehouse.options,
            **options,
        )

    def _has_table(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self):
        """Yield a JDBC connection, rolling back any uncommitted work on exit."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.warehouse.credentials.items():
            properties.setProperty(name, value)
        driver_class = self.warehouse.options.get("driver")
        if driver_class:
            # JARs passed to spark-submit are visible only to the thread's context class loader.
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            connect = loader.loadClass(driver_class).newInstance().connect
        else:
            connect = jvm.java.sql.DriverManager.getConnection
        connection = connect(self.warehouse.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)
