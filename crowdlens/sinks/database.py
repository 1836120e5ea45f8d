"""JDBC sink for the post and profile tables.

Executors load a staging table in parallel. A single MERGE statement then applies it to the target
table, so each upsert is atomic. PostgreSQL 15 or later and Apache Derby are supported.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    octet_length,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from crowdlens.functions.json_text import parse_json_strict
from crowdlens.operators.merging import (
    REFRESHED_POST_COLUMNS,
    REFRESHED_PROFILE_COLUMNS,
)
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.schemas import DOUBLE, LONG, POST, PROFILE, TEXT, TEXT_ARRAY, TIMESTAMP
from crowdlens.session import materialize_as_table, is_local_mode, temporary_tables
from crowdlens.sinks.store import POST_TABLE, PROFILE_TABLE

URL_SETTING = "spark.crowdlens.database.url"

_JSON_COLUMNS = ("active_hours", "top_subreddits", "signals")


class DatabaseUnavailable(ConnectionError):
    """The database is unreachable from this session, or a required table is missing."""


@dataclass(frozen=True)
class TableSpec:
    """A target table: its key, columns to update on conflict, and timestamp to partition reads by."""

    name: str
    schema: StructType
    keys: Sequence[str]
    refreshed: Sequence[str]
    split_by: str


POST_TABLE_SPEC = TableSpec(
    POST_TABLE, POST, ["id"], REFRESHED_POST_COLUMNS, "fetched_at"
)
PROFILE_TABLE_SPEC = TableSpec(
    PROFILE_TABLE, PROFILE, AUTHOR_KEY, REFRESHED_PROFILE_COLUMNS, "updated_at"
)


class PostgresDialect:
    """Stores arrays natively and the three JSON profile columns as JSONB."""

    jdbc_class = "org.postgresql.Driver"
    # stringtype=unspecified allows string parameters to be bound to JSONB columns.
    properties = {"stringtype": "unspecified", "reWriteBatchedInserts": "true"}
    _types = {
        TEXT: "TEXT",
        TEXT_ARRAY: "TEXT[]",
        LONG: "BIGINT",
        DOUBLE: "DOUBLE PRECISION",
        TIMESTAMP: "TIMESTAMPTZ",
    }

    def column_type(self, field: StructField, table: TableSpec) -> str:
        return "JSONB" if field.name in _JSON_COLUMNS else self._types[field.dataType]

    def encode(self, field: StructField) -> Column:
        """Encode a column for PostgreSQL, replacing NUL characters and nulling malformed JSON."""
        value = col(field.name)
        if field.name in _JSON_COLUMNS:
            return when(
                parse_json_strict(value, "map<string, variant>")["valid"], value
            )
        return replace(value, lit("\0"), lit("�")) if field.dataType == TEXT else value

    def key_extras(self, table: TableSpec) -> dict[str, Column]:
        return {}


class DerbyDialect:
    """Stores arrays and objects as JSON strings, and non-key strings as unbounded CLOBs."""

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    properties: dict[str, str] = {}
    _types = {
        TEXT: "CLOB",
        TEXT_ARRAY: "CLOB",
        LONG: "BIGINT",
        DOUBLE: "DOUBLE",
        TIMESTAMP: "TIMESTAMP",
    }

    def column_type(self, field: StructField, table: TableSpec) -> str:
        needs_comparison = field.name in (*table.keys, "source")
        return "VARCHAR(32672)" if needs_comparison else self._types[field.dataType]

    def encode(self, field: StructField) -> Column:
        """Encode a column for Derby, serializing arrays to JSON and nulling non-finite doubles."""
        value = col(field.name)
        if field.dataType == DOUBLE:
            return when(F.abs(value) < math.inf, value)
        return to_json(value) if field.dataType == TEXT_ARRAY else value

    def key_extras(self, table: TableSpec) -> dict[str, Column]:
        """Return length columns to add to the key, as Derby comparisons ignore trailing spaces."""
        return {f"{key}_length": octet_length(key).cast("long") for key in table.keys}


_DIALECTS = {"jdbc:postgresql:": PostgresDialect, "jdbc:derby:": DerbyDialect}


def _format_column_list(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + name for name in columns)


def _build_join_condition(
    join_keys: Sequence[str], left_alias: str, right_alias: str
) -> str:
    return " AND ".join(
        f"{left_alias}.{key} = {right_alias}.{key}" for key in join_keys
    )


class Database:
    """A JDBC database, read and written over at most `connections` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        dialects = [
            dialect for scheme, dialect in _DIALECTS.items() if url.startswith(scheme)
        ]
        if not dialects:
            raise ValueError(
                f"the database address must start with one of {list(_DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self.dialect = dialects[0]()
        self.properties = {"driver": self.dialect.jdbc_class, **self.dialect.properties}
        self.properties.update(properties or {})
        self.connections = min(connections, spark.sparkContext.defaultParallelism)

    def create_tables(self) -> None:
        """Create the post and profile tables with their primary keys, if they do not exist."""
        with self._statement() as statement:
            existing_tables = self._table_names(statement.getConnection())
            for table in (POST_TABLE_SPEC, PROFILE_TABLE_SPEC):
                if table.name not in existing_tables:
                    primary_key = (
                        f"PRIMARY KEY ({_format_column_list(self._key(table))})"
                    )
                    statement.execute(
                        f"CREATE TABLE {table.name} ({self._columns(table)}, {primary_key})"
                    )

    @temporary_tables()
    def upsert(self, table: TableSpec, df: DataFrame) -> None:
        """Atomically upsert `df` into `table`. Rows that share a key must be exact duplicates."""
        encoded_columns = (
            self.dialect.encode(field).alias(field.name) for field in table.schema
        )
        encoded_df = materialize_as_table(
            df.select(*encoded_columns).withColumns(self.dialect.key_extras(table))
        )
        staging_table = f"{table.name}_stage_{uuid.uuid4().hex[:12]}"
        self.execute(f"CREATE TABLE {staging_table} ({self._columns(table)})")
        try:
            writer = encoded_df.repartition(self.connections, *table.keys).write
            writer.jdbc(self.url, staging_table, "append", self.properties)
            # A task that is retried after committing leaves duplicate rows in the staging table.
            if (
                self._count(staging_table)
                > encoded_df.select(*table.keys).distinct().count()
            ):
                self.execute(*self._drop_repeats(table, staging_table))
            self.execute(self._merge(table, staging_table, encoded_df.columns))
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned by timestamp range."""
        self._require(table)
        partition_column = table.split_by
        bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table.name}) span"
        bounds_df = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        )
        lower_bound, upper_bound = bounds_df.select(
            *(bounds_df[name].cast("string") for name in bounds_df.columns)
        ).first()
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table.name, fetchsize=10_000, **self.properties
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = reader.load()
        df = df.toDF(*(name.lower() for name in df.columns))

        def decode_column(field: StructField) -> Column:
            if field.dataType == TEXT_ARRAY and df.schema[field.name].dataType == TEXT:
                return from_json(field.name, TEXT_ARRAY).alias(field.name)
            return col(field.name).cast(field.dataType).alias(field.name)

        return df.select(*map(decode_column, table.schema))

    def execute(self, *statements: str) -> None:
        """Execute SQL statements, each in its own transaction."""
        with self._statement() as statement:
            for sql in statements:
                statement.execute(sql)

    def _require(self, table: TableSpec) -> None:
        with self._statement() as statement:
            if table.name not in self._table_names(statement.getConnection()):
                raise DatabaseUnavailable(f"the database has no table {table.name}")

    def _count(self, table_name: str) -> int:
        with self._statement() as statement:
            result_set = statement.executeQuery(f"SELECT count(*) FROM {table_name}")
            result_set.next()
            return result_set.getLong(1)

    def _drop_repeats(self, table: TableSpec, staging_table: str) -> list[str]:
        key_columns = self._key(table)
        return [
            # Added after the load: Derby aborts a writer if another connection reads its sequence.
            f"ALTER TABLE {staging_table} ADD COLUMN stage_row BIGINT GENERATED ALWAYS AS IDENTITY",
            f"CREATE INDEX {staging_table}_key ON {staging_table} ({_format_column_list(key_columns)}, stage_row)",
            f"""DELETE FROM {staging_table} WHERE EXISTS (
                    SELECT 1 FROM {staging_table} earlier
                    WHERE {_build_join_condition(key_columns, "earlier", staging_table)}
                      AND earlier.stage_row < {staging_table}.stage_row)""",
        ]

    def _merge(
        self, table: TableSpec, staging_table: str, columns: Sequence[str]
    ) -> str:
        set_clause = ", ".join(f"{name} = s.{name}" for name in table.refreshed)
        return f"""MERGE INTO {table.name} t USING {staging_table} s ON {_build_join_condition(self._key(table), "t", "s")}
            WHEN MATCHED THEN UPDATE SET {set_clause}
            WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, "s.")})"""

    def _key(self, table: TableSpec) -> list[str]:
        return [*table.keys, *self.dialect.key_extras(table)]

    def _columns(self, table: TableSpec) -> str:
        column_defs = [
            f"{f.name} {self.dialect.column_type(f, table)}" for f in table.schema
        ]
        return ", ".join(
            column_defs + [f"{name} BIGINT" for name in self.dialect.key_extras(table)]
        )

    @staticmethod
    def _table_names(connection) -> set[str]:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), "%", None
        )
        names = set()
        while result_set.next():
            names.add(result_set.getString("TABLE_NAME").lower())
        return names

    @contextmanager
    def _statement(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            # Spark's DriverRegistry also finds JDBC drivers added with --jars or --packages.
            jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.dialect.jdbc_class)
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            redacted_url = self.url.partition("?")[0].partition(";")[0]
            reason = error.java_exception.toString().replace(self.url, redacted_url)
            raise DatabaseUnavailable(
                f"cannot connect to {redacted_url}: {reason}"
            ) from None
        try:
            yield connection.createStatement()
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in the driver JVM, for test runs in local mode."""
    if not is_local_mode(spark):
        raise DatabaseUnavailable(
            f"executors cannot reach an embedded database; set {URL_SETTING} to a JDBC address"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:crowdlens_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by throwing an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at `spark.crowdlens.database.url`, or an embedded one if that is unset."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
    else:
        with embedded_database(spark) as database:
            yield database
