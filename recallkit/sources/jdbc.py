"""Read and write relational database tables over parallel JDBC connections."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cached_property
from time import sleep
from typing import NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

from recallkit.storage.scratch import runs_in_one_process, new_scratch_location

SETTINGS_PREFIX = "spark.recallkit.jdbc"
URL_SETTING = f"{SETTINGS_PREFIX}.url"
MAX_CONNECTIONS = 8
MAX_CONNECT_ATTEMPTS = 3
CONNECT_RETRY_DELAY_SECONDS = 2
CONNECT_TIMEOUT_SECONDS = 30
MAX_LOAD_ATTEMPTS = 3

_OPTIONS = {"batchsize": "10000", "fetchsize": "10000", "preferTimestampNTZ": "true"}
# Derby stores text as CLOB, which it cannot compare, so Spark has to do the filtering.
_PRODUCT_OPTIONS = {"Apache Derby": {"pushDownPredicate": "false"}}
# Connection properties by JDBC subprotocol. Without a cursor, MySQL's connector buffers a task's entire result set.
_CONNECTOR_PROPERTIES = {
    "mysql": {
        "connectTimeout": str(CONNECT_TIMEOUT_SECONDS * 1000),
        "useCursorFetch": "true",
        "rewriteBatchedStatements": "true",
    },
    "mariadb": {"connectTimeout": str(CONNECT_TIMEOUT_SECONDS * 1000)},
    "postgresql": {"connectTimeout": str(CONNECT_TIMEOUT_SECONDS)},
}
# These databases implicitly commit DDL, but can rename several tables in a single statement.
_WITHOUT_DDL_TRANSACTIONS = {"MySQL", "MariaDB"}
_RENAME_SQL = {"Apache Derby": "RENAME TABLE {} TO {}"}
_DEFAULT_RENAME_SQL = "ALTER TABLE {} RENAME TO {}"
_ROW_HASH_SQL = {
    "MySQL": "CRC32(CONCAT_WS('|', {}))",
    "MariaDB": "CRC32(CONCAT_WS('|', {}))",
    "PostgreSQL": "HASHTEXT(CONCAT_WS('|', {}))",
}

log = logging.getLogger(__name__)


class IncompleteLoadError(RuntimeError):
    """The staged row count did not match the source; the target table is unchanged."""


class KeyRange(NamedTuple):
    """A table's row count and the minimum and maximum of its integer key; all 0 for an empty table."""

    rows: int
    least: int
    greatest: int


class Database:
    """A JDBC database client. `properties` holds the credentials; `connections` limits concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        subprotocol = url.removeprefix("jdbc:").partition(":")[0]
        self._properties = _CONNECTOR_PROPERTIES.get(subprotocol, {}) | dict(
            properties or {}
        )

    def read_table(self, name: str, partition_expr: str | None = None) -> DataFrame:
        """Read a table with `read_ranges` if an index has a leading integer column and no `partition_expr` is given.

        Otherwise, partition the read as in `read_query`.
        """
        key = None if partition_expr else self._indexed_integer(name)
        return (
            self.read_ranges(name, key)
            if key
            else self._read(self._quoted(name), partition_expr)
        )

    def read_query(self, query: str, partition_expr: str | None = None) -> DataFrame:
        """Read a deterministic query's result, partitioned by an integer expression modulo the connection count.

        `partition_expr` is that expression in the database's SQL dialect. It defaults to a row hash, so no key is
        needed. The partition predicates cover every row exactly once, even where the expression is null.
        """
        return self._read(f"({query}) query_rows", partition_expr)

    def read_ranges(
        self, name: str, key: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table range-partitioned by an integer key, so that each connection can use the key's index.

        `schema` overrides the types that the database reports.
        """
        bounds = self.key_span(name, key)
        options = self._options | ({"customSchema": schema.toDDL()} if schema else {})
        return self.spark.read.jdbc(
            self.url,
            self._quoted(name),
            key,
            bounds.least,
            bounds.greatest + 1,
            self.connections,
            properties=options,
        )

    def key_span(self, name: str, key: str) -> KeyRange:
        """Query the database for a table's row count and the bounds of an integer key."""
        return KeyRange(
            *self._measure(
                name,
                "COUNT(*)",
                f"MIN({self._quoted(key)})",
                f"MAX({self._quoted(key)})",
            )
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's data and schema. The existing table is kept until all new rows are staged."""
        with self._staged(df) as staging, self._connection() as connection:
            self._execute(
                connection, *self._swap(name, staging, self._exists(connection, name))
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append rows to an existing table, matching columns by name."""
        columns = ", ".join(map(self._quoted, df.columns))
        with self._staged(df) as staging, self._connection() as connection:
            target = self._quoted(name)
            source = self._quoted(staging)
            self._execute(
                connection,
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}",
            )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the connection's default schema."""
        with self._connection() as connection:
            return self._exists(connection, name)

    def _swap(self, name: str, staging: str, target_exists: bool) -> list[str]:
        """Build the statements that swap in the staging table. A failure never leaves a partial target table."""
        target, source, backup = map(
            self._quoted, (name, staging, f"{staging}_replaced")
        )
        rename_sql = _RENAME_SQL.get(self._product, _DEFAULT_RENAME_SQL).format(
            source, target
        )
        if not target_exists:
            return [rename_sql]
        if self._product in _WITHOUT_DDL_TRANSACTIONS:
            return [
                f"RENAME TABLE {target} TO {backup}, {source} TO {target}",
                f"DROP TABLE {backup}",
            ]
        return [f"DROP TABLE {target}", rename_sql]

    def _indexed_integer(self, name: str) -> str | None:
        """Return a leading index column of integer type, if there is one, preferring unique indexes."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_ref = (connection.getCatalog(), connection.getSchema(), name)
            with closing(metadata.getIndexInfo(*table_ref, False, True)) as index:
                entries = iter(index.next, False)
                columns = [
                    (index.getString("COLUMN_NAME"), index.getInt("ORDINAL_POSITION"))
                    for _ in entries
                ]
        leading_columns = [
            column for column, position in columns if position == 1 and column
        ]
        if not leading_columns:
            return None
        schema = self.spark.read.jdbc(
            self.url, self._quoted(name), properties=self._options
        ).schema
        return next(
            (
                column
                for column in leading_columns
                if isinstance(schema[column].dataType, IntegralType)
            ),
            None,
        )

    def _read(self, source: str, partition_expr: str | None) -> DataFrame:
        unpartitioned_df = self.spark.read.jdbc(
            self.url, source, properties=self._options
        )
        partition_expr = partition_expr or self._row_hash(unpartitioned_df.schema)
        if not partition_expr:
            return unpartitioned_df
        predicates = [
            f"COALESCE(ABS(MOD({partition_expr}, {self.connections})), 0) = {n}"
            for n in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._options
        )

    def _row_hash(self, schema: StructType) -> str:
        if self._product in _ROW_HASH_SQL:
            return _ROW_HASH_SQL[self._product].format(
                ", ".join(map(self._quoted, schema.names))
            )
        # Standard SQL has no hash function; string lengths and integers vary enough to spread rows across partitions.
        templates = {StringType: "LENGTH({})", IntegralType: "MOD({}, 1009)"}
        return " + ".join(
            f"COALESCE({template.format(self._quoted(field.name))}, 0)"
            for field in schema
            for data_type, template in templates.items()
            if isinstance(field.dataType, data_type)
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a temporary staging table and yield its name.

        The row count is verified because a task that is retried after committing inserts duplicates.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            staging = f"staging_{uuid4().hex[:16]}"
            try:
                writer = df.write.option("numPartitions", self.connections)
                writer.jdbc(self.url, self._quoted(staging), properties=self._options)
                if self._count(staging) == expected_count:
                    yield staging
                    return
            finally:
                with self._connection() as connection:
                    if self._exists(connection, staging):
                        self._execute(connection, f"DROP TABLE {self._quoted(staging)}")
        raise IncompleteLoadError(
            f"the database did not receive exactly {expected_count} rows"
        )

    def _count(self, name: str) -> int:
        return self._measure(name, "COUNT(*)")[0]

    def _measure(self, name: str, *aggregates: str) -> list[int]:
        query = f"SELECT {', '.join(aggregates)} FROM {self._quoted(name)}"
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [result.getLong(position + 1) for position in range(len(aggregates))]

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        for attempt in range(1, MAX_CONNECT_ATTEMPTS + 1):
            try:
                connection = self._connect()
                break
            except Py4JJavaError:
                if attempt == MAX_CONNECT_ATTEMPTS:
                    raise
                log.warning(
                    "could not connect to the database (attempt %d of %d)",
                    attempt,
                    MAX_CONNECT_ATTEMPTS,
                )
                sleep(CONNECT_RETRY_DELAY_SECONDS)
        try:
            yield connection
        finally:
            connection.close()

    def _connect(self) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    @staticmethod
    def _execute(connection: JavaObject, *statements: str) -> None:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Py4JJavaError:
            connection.rollback()
            raise

    @staticmethod
    def _exists(connection: JavaObject, name: str) -> bool:
        tables = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), name, None
        )
        try:
            return any(
                tables.getString("TABLE_NAME") == name for _ in iter(tables.next, False)
            )
        finally:
            tables.close()

    @cached_property
    def _traits(self) -> tuple[str, str]:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            return (
                metadata.getDatabaseProductName(),
                metadata.getIdentifierQuoteString(),
            )

    @property
    def _product(self) -> str:
        return self._traits[0]

    @property
    def _options(self) -> dict[str, str]:
        return _OPTIONS | _PRODUCT_OPTIONS.get(self._product, {}) | self._properties

    def _quoted(self, name: str) -> str:
        quote = self._traits[1]
        return quote + name.replace(quote, quote * 2) + quote


def get_configured_database(spark: SparkSession, role: str | None = None) -> Database:
    """Return the database from the session config. Settings for a `role`, such as `raw`, override the general ones."""

    def get_setting(name: str) -> str | None:
        role_value = (
            spark.conf.get(f"{SETTINGS_PREFIX}.{role}.{name}", None) if role else None
        )
        return (
            spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
            if role_value is None
            else role_value
        )

    if not get_setting("url"):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    credentials = {
        name: get_setting(name)
        for name in ("user", "password")
        if get_setting(name) is not None
    }
    return Database(
        spark,
        get_setting("url"),
        credentials,
        int(get_setting("connections") or MAX_CONNECTIONS),
    )


def get_session_database(spark: SparkSession, role: str | None = None) -> Database:
    """Return the configured database. A local session without one falls back to a new embedded Derby database."""
    is_configured = any(
        spark.conf.get(key, None)
        for key in (URL_SETTING, f"{SETTINGS_PREFIX}.{role}.url")
    )
    if is_configured or not runs_in_one_process(spark.sparkContext):
        return get_configured_database(spark, role)
    location = urlsplit(new_scratch_location(spark))
    if location.scheme != "file":
        return Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")
    system_properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{location.path}.log")
    return Database(spark, f"jdbc:derby:{location.path};create=true")
