"""JDBC access to the relational database that serves lookups.

Connection settings come from the Spark config under `spark.procedure_costs.jdbc.`: `url`,
`connections`, and any JDBC option such as `user`. The password is read from the
environment variable PROCEDURE_COSTS_DB_PASSWORD.
"""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from procedure_costs.session import is_single_process

SETTINGS_PREFIX = "spark.procedure_costs.jdbc."
PASSWORD_ENV_VAR = "PROCEDURE_COSTS_DB_PASSWORD"

_JDBC_BATCH_SIZE = 10_000
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class _Dialect:
    rename: str
    longest_varchar: int
    # Spark binds a null string as the database's long text type, which Derby rejects for VARCHAR.
    varchar_takes_null: bool
    # SQL template that appends a sentinel character to a text column for exact string comparison.
    terminated_text: str
    long_text: str


_DIALECTS = {
    "derby": _Dialect(
        "RENAME TABLE {} TO {}",
        32_672,
        False,
        "CAST({} || '.' AS VARCHAR(32672))",
        "CLOB",
    ),
    "postgresql": _Dialect(
        "ALTER TABLE {} RENAME TO {}",
        10_485_760,
        True,
        "({} || '.') COLLATE \"C\"",
        "TEXT",
    ),
}


@dataclass(frozen=True)
class Database:
    """JDBC client that reads and writes tables using at most `connections` concurrent Spark tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def __post_init__(self) -> None:
        if self.url.split(":")[1] not in _DIALECTS:
            raise ValueError(f"The supported databases are {', '.join(_DIALECTS)}")

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS[self.url.split(":")[1]]

    def has_table(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            tables = metadata.getTables(None, connection.getSchema(), stored_name, None)
            while tables.next():
                if tables.getString("TABLE_NAME") == stored_name:
                    return True
            return False

    def replace(self, table: str, df: DataFrame) -> None:
        """Load `df` into a staging table, then swap it in for `table` in one transaction."""
        self.transaction(self.replacing(table, df))

    def replacing(self, table: str, df: DataFrame) -> list[str]:
        """Load `df` into a staging table and return the SQL statements that swap it in for `table`."""
        drop_statements = [f"DROP TABLE {table}"] if self.has_table(table) else []
        return [
            *drop_statements,
            self._dialect.rename.format(self._load(f"{table}_loading", df), table),
        ]

    def setting_texts(
        self, table: str, key_column: str, column: str, updates_df: DataFrame
    ) -> list[str]:
        """Stage the (unique key, text) pairs in `updates_df` and return the SQL statements that apply them to `table`.

        `column` is added if it is missing. Rows with no exact match on `key_column` keep their value.
        """
        # Encode nulls as a flag, since a null would force the whole column to a long text type.
        staging_df = (
            updates_df.toDF("code", "wording")
            .dropna(subset="code")
            .withColumn("absent", F.isnull("wording"))
        )
        staging_table = self._load(f"{table}_texts", staging_df.fillna({"wording": ""}))
        target_key = f'{table}."{key_column}"'
        source_key = f'{staging_table}."code"'
        exact_match = " = ".join(
            map(self._dialect.terminated_text.format, (target_key, source_key))
        )
        match_clause = (
            f"FROM {staging_table} WHERE {target_key} = {source_key} AND {exact_match}"
        )
        value_subquery = (
            f'SELECT CASE WHEN "absent" THEN NULL ELSE "wording" END {match_clause}'
        )
        add_column_sql = (
            f'ALTER TABLE {table} ADD COLUMN "{column}" {self._dialect.long_text}'
        )
        return [
            *([] if column in self.read(table).columns else [add_column_sql]),
            f'CREATE INDEX {staging_table}_code ON {staging_table} ("code")',
            f'UPDATE {table} SET "{column}" = ({value_subquery}) WHERE (SELECT COUNT(*) {match_clause}) > 0',
            f"DROP TABLE {staging_table}",
        ]

    def transaction(self, statements: Sequence[str]) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the whole table, in parallel range partitions of the integer column `split_by` if given."""
        reader = self._reader().option("dbtable", table)
        if split_by is None:
            return reader.load()
        low, high = self.query(
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}'
        ).first()
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": low or 0,
            "upperBound": high or 0,
        }
        return reader.options(
            numPartitions=self.connections, **partition_options
        ).load()

    def rows_with(self, table: str, filters: Mapping[str, str]) -> DataFrame:
        """Return the rows that exactly match `filters`. Spark quotes the values and pushes the predicates down."""
        sentinel_template = self._dialect.terminated_text
        sentinel_exprs = (
            sentinel_template.format(f'"{column}"') + f' AS "{column}_terminated"'
            for column in filters
        )
        df = self.query(
            f"SELECT stored.*, {', '.join(sentinel_exprs)} FROM {table} stored"
        )
        for column, value in filters.items():
            df = df.filter(
                (F.col(column) == value)
                & (F.col(f"{column}_terminated") == f"{value}.")
            )
        return df.drop(*(f"{column}_terminated" for column in filters))

    def query(self, sql: str) -> DataFrame:
        """Push `sql` down to the database and return the result."""
        return self._reader().option("query", sql).load()

    def distinct_texts(self, table: str, column: str) -> DataFrame:
        """Return the distinct values of a text column, deduplicated in the database.

        SQL comparison may ignore trailing spaces, so a sentinel character is appended
        for the comparison and stripped from the result.
        """
        sentinel_expr = self._dialect.terminated_text.format(f'"{column}"')
        distinct_df = self.query(
            f'SELECT DISTINCT {sentinel_expr} AS "terminated" FROM {table}'
        )
        return distinct_df.select(
            F.left("terminated", F.length("terminated") - 1).alias(column)
        )

    def _load(self, staging_table: str, df: DataFrame) -> str:
        """Overwrite `staging_table` with `df`, verify the row count and return the table name.

        Each task commits once, but a task lost just after its commit is rerun and writes
        duplicates. The row count check detects this, and the whole load is retried.
        """
        expected_count, column_types = self._measure(df)
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_JDBC_BATCH_SIZE
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", self.options)
            if (
                self.query(f"SELECT COUNT(*) AS loaded FROM {staging_table}").first()[0]
                == expected_count
            ):
                return staging_table
        raise RuntimeError(
            f"{staging_table} did not get exactly {expected_count} rows; the served tables are unchanged"
        )

    def _measure(self, df: DataFrame) -> tuple[int, str]:
        """Return the row count and DDL for the string columns that can use VARCHAR, sized to their longest values."""
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        stat_exprs = (
            F.struct(F.count(name), F.max(F.octet_length(name)))
            for name in string_columns
        )
        row_count, *column_stats = df.agg(F.count("*"), *stat_exprs).first()
        column_types = [
            f"{name} VARCHAR({width or 1})"
            for name, (non_null_count, width) in zip(string_columns, column_stats)
            if (width or 1) <= self._dialect.longest_varchar
            and (non_null_count == row_count or self._dialect.varchar_takes_null)
        ]
        return row_count, ", ".join(column_types)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=_JDBC_BATCH_SIZE)
            .options(**self.options)
        )

    def _connect(self, **extra_options: str):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in {**self.options, **extra_options}.items():
            properties.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured in the Spark session, or None if no URL is set."""
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in options:
        return None
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    url = options.pop("url")
    connections = int(options.pop("connections", Database.connections))
    return Database(spark, url, options, connections)


@contextmanager
def serving_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an embedded in-memory one that is dropped on exit.

    The embedded database needs no server, but it is only visible to the driver process,
    so remote executors cannot use it.
    """
    configured_db = get_configured_database(spark)
    if configured_db:
        yield configured_db
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"Executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    embedded_db = Database(spark, f"jdbc:derby:memory:serving_{uuid.uuid4().hex}")
    embedded_db._connect(create="true").close()
    try:
        yield embedded_db
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            embedded_db._connect(drop="true")
