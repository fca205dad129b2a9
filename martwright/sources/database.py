"""Bulk reads and writes of relational database tables over parallel JDBC connections."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from martwright.functions.expressions import quoted
from martwright.session import is_local_mode
from martwright.storage.scratch import (
    materialized,
    create_scratch_folder,
    get_shared_folder,
)

MAX_LOAD_ATTEMPTS = 3
HISTOGRAM_BINS = 1024
DERBY_MAX_PRECISION = 31


class KeyRange(NamedTuple):
    low: int
    high: int
    row_count: int


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are passed to Spark's JDBC source: ``user``, ``password``, ``truncate``, etc."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 20_000

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table with its column types, in balanced partitions if ``split_by`` names an integer column.

        Spark's ``partitionColumn`` uses equal-width ranges, which skews nearly all rows onto one
        connection when the key has gaps.
        """
        try:
            unpartitioned = spark.read.jdbc(
                self.url, table, properties=self._properties()
            )
        except Exception as error:
            raise LookupError(f"Cannot read the database table {table}") from error
        boundaries = (
            self._even_cuts(spark, table, split_by)
            if split_by and self.connections > 1
            else []
        )
        if not boundaries:
            return unpartitioned
        key = self._quoted(split_by)
        predicates = [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *(
                f"{key} >= {low} AND {key} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{key} >= {boundaries[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def read_scattered(
        self, spark: SparkSession, table: str, split_by: Sequence[str]
    ) -> DataFrame:
        """Read a table that has no integer key over parallel connections.

        Rows are bucketed by the last character or digit of each ``split_by`` column, using at most the first three.
        """
        unpartitioned = self.read(spark, table)
        dtypes = dict(unpartitioned.dtypes)
        suffix_exprs = [
            self._last_character(self._quoted(name), dtypes[name])
            for name in split_by[:3]
        ]
        bucket_expr = (
            f"CONCAT({', '.join(suffix_exprs)})"
            if self._is("mysql", "mariadb")
            else " || ".join(suffix_exprs)
        )
        counts = self._aggregate(
            spark,
            f"SELECT t, COUNT(*) AS n FROM (SELECT {bucket_expr} AS t FROM {table}) x GROUP BY t",
        )
        # Only alphanumeric buckets are listed in predicates. All other rows go to the catch-all partition.
        alphanumeric_buckets = (
            counts.toDF("tag", "n").filter(r"tag RLIKE r'\A[0-9A-Za-z]+\z'").collect()
        )
        partitions = [
            [0, []] for _ in range(min(self.connections, len(alphanumeric_buckets)))
        ]
        for bucket, count in sorted(alphanumeric_buckets, key=lambda row: -row.n):
            smallest_partition = min(partitions)
            smallest_partition[0] += count
            smallest_partition[1].append(f"'{bucket}'")
        if len(partitions) < 2:
            return unpartitioned
        _, *in_lists = (", ".join(values) for _, values in sorted(partitions))
        # Derby would expand NOT IN into one copy of the expression for each value.
        catch_all = (
            f"CASE WHEN {bucket_expr} IN ({', '.join(in_lists)}) THEN 1 ELSE 0 END = 0"
        )
        predicates = [
            catch_all,
            *(f"{bucket_expr} IN ({values})" for values in in_lists),
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def replace(
        self, rows: DataFrame, table: str, row_count: int | None = None
    ) -> None:
        """Create or overwrite the table with ``rows``. Pass ``row_count`` if it is known.

        Tasks commit independently, so a task lost just after its commit inserts duplicates when Spark
        retries it. The row count is therefore verified, and the load is retried on a mismatch.
        """
        expected_count = rows.count() if row_count is None else row_count
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(rows, table, "overwrite")
            ((loaded_count,),) = self.row_count(rows.sparkSession, table).collect()
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"The database table {table} holds {loaded_count} rows instead of {expected_count}"
        )

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to the table, creating it if it does not exist."""
        self._write(rows, table, "append")

    def append_absent(self, rows: DataFrame, table: str, key: str) -> None:
        """Atomically and idempotently insert the rows whose integer ``key`` is not yet in the table.

        New rows are loaded into a dedicated staging table, verified by row count and copied in one statement.
        Concurrent writers to the table are not supported.
        """
        spark = rows.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.append(rows.filter("false"), table)
        existing_keys = self.read(spark, table, split_by=key).select(key)
        columns = ", ".join(map(self._quoted, rows.columns))
        with materialized(spark, rows.join(existing_keys, key, "anti")) as new_rows:
            self.append(new_rows.filter("false"), staging_table)
            try:
                self.replace(new_rows, staging_table)
                self._execute(
                    spark,
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                )
            finally:
                self._execute(spark, f"DROP TABLE {staging_table}")

    def row_count(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the table's ``row_count``, computed in the database."""
        return (
            self._aggregate(spark, f"SELECT COUNT(*) AS n FROM {table}")
            .toDF("n")
            .selectExpr("bigint(n) AS row_count")
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        properties = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
            **self._properties(),
        }
        try:
            self._storable(rows).write.jdbc(self.url, table, mode, properties)
        except Exception as error:
            error.add_note(f"While loading the database table {table}")
            raise

    def _storable(self, rows: DataFrame) -> DataFrame:
        """Cap decimal precision for Derby while preserving scale. Spark would reduce the scale and lose the cents."""
        if not self._is("derby"):
            return rows
        return rows.selectExpr(
            *(
                (
                    f"cast({quoted(f.name)} AS decimal({DERBY_MAX_PRECISION},{f.dataType.scale})) AS {quoted(f.name)}"
                    if isinstance(f.dataType, DecimalType)
                    and f.dataType.precision > DERBY_MAX_PRECISION
                    else quoted(f.name)
                )
                for f in rows.schema
            )
        )

    def _even_cuts(self, spark: SparkSession, table: str, column: str) -> list[int]:
        """Return partition boundaries that balance row counts, using histograms computed in the database."""
        key = self._quoted(column)
        range_query = (
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT({key}) AS n FROM {table}"
        )
        full_range = KeyRange(*self._aggregate(spark, range_query).first())
        target_size = full_range.row_count / self.connections
        boundaries = []
        cumulative_rows = 0
        pending = [full_range] if full_range.row_count else []
        while pending:
            key_range = pending.pop()
            if key_range.row_count > target_size / 2 and key_range.low < key_range.high:
                pending += sorted(
                    self._histogram(spark, table, key, key_range), reverse=True
                )
                continue
            if cumulative_rows >= target_size * (len(boundaries) + 1):
                boundaries.append(key_range.low)
            cumulative_rows += key_range.row_count
        return boundaries

    def _histogram(
        self, spark: SparkSession, table: str, key: str, key_range: KeyRange
    ) -> list[KeyRange]:
        bin_width = (key_range.high - key_range.low) // HISTOGRAM_BINS + 1
        binned_query = (
            f"SELECT {key} AS k, FLOOR(({key} - ({key_range.low})) / {bin_width}) AS bin_no"
            f" FROM {table} WHERE {key} BETWEEN {key_range.low} AND {key_range.high}"
        )
        histogram_query = f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({binned_query}) b GROUP BY bin_no"
        return [
            KeyRange(*row) for row in self._aggregate(spark, histogram_query).collect()
        ]

    def _last_character(self, column: str, dtype: str) -> str:
        if dtype == "string":
            suffix_expr = f"CASE WHEN LENGTH({column}) > 0 THEN CAST(SUBSTR({column}, LENGTH({column})) AS CHAR(1)) END"
        else:
            suffix_expr = f"CAST(ABS(MOD({column}, 10)) AS CHAR(1))"
        return f"COALESCE({suffix_expr}, '0')"

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement once, from the driver. A Spark task might run it twice."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _aggregate(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._properties()
        )

    def _properties(self) -> dict[str, str]:
        # Disable predicate pushdown for Derby, which stores strings as CLOBs and cannot compare them.
        dialect_options = {"pushDownPredicate": "false"} if self._is("derby") else {}
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_size),
            **dialect_options,
            **self.options,
        }

    def _quoted(self, column: str) -> str:
        quote_char = "`" if self._is("mysql", "mariadb") else '"'
        return quote_char + column.replace(quote_char, 2 * quote_char) + quote_char

    def _is(self, *dialects: str) -> bool:
        return self.url.startswith(tuple(f"jdbc:{dialect}:" for dialect in dialects))


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty in-process Derby database for experiments and tests. It lasts until the application exits."""
    if not is_local_mode(spark) or urlsplit(get_shared_folder(spark)).scheme not in (
        "",
        "file",
    ):
        raise RuntimeError(
            "An embedded database needs a single machine with local scratch space; name a JDBC URL"
        )
    folder = urlsplit(create_scratch_folder(spark, "database")).path
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Database(f"jdbc:derby:{folder}/tables;create=true")


def get_configured_database(spark: SparkSession, role: str) -> Database:
    """Return the database set by ``spark.martwright.<role>.url`` and ``.connections``, or a new embedded one."""
    url, connections = (
        spark.conf.get(f"spark.martwright.{role}.{name}", None)
        for name in ("url", "connections")
    )
    database = Database(url) if url else create_embedded_database(spark)
    return replace(database, connections=int(connections or database.connections))
