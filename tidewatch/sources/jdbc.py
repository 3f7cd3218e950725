"""JDBC source and sink, addressed as ``jdbc:<url>#<table>`` or, for reads only, ``jdbc:<url>#<query>``."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import materialize

# String key columns need an explicit length because databases cannot compare or index unbounded text.
_KEY_TYPE = "VARCHAR(512)"


def is_jdbc(location: str) -> bool:
    return location.startswith("jdbc:")


def _parse_location(location: str) -> tuple[str, str]:
    url, _, relation = location.partition("#")
    if not relation.strip():
        raise ValueError("a database location has the form jdbc:<url>#<table or query>")
    return url, relation.strip()


def read_jdbc(spark: SparkSession, location: str) -> DataFrame:
    """Read a database table or query with predicate pushdown and column pruning."""
    url, relation = _parse_location(location)
    option = "query" if len(relation.split()) > 1 else "dbtable"
    return spark.read.format("jdbc").option("url", url).option(option, relation).load()


class JdbcTable:
    """A JDBC sink that commits each batch atomically and exactly once.

    Executors write to a staging table in parallel. A single transaction then moves the rows into the target and
    records the batch for this ``writer_id`` in the commit log ``<table>_batches``. Rows are upserted by ``keys``
    if given, and appended otherwise. If ``add`` (a column to increment) or ``revise`` (columns to overwrite) is set,
    only those columns are updated in matching rows, preserving values set by other writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        writer_id: str,
        keys: Sequence[str] = (),
        add: str = "",
        revise: Sequence[str] = (),
    ):
        self._spark, self._location = spark, location
        self._url, self._table = _parse_location(location)
        self._writer = hashlib.sha256(writer_id.encode()).hexdigest()
        self._keys = list(keys)
        self._add = add
        self._revise = list(revise)

    def write(self, df: DataFrame, batch_id: int) -> None:
        empty_commits_df = self._spark.range(0).select(
            F.lit("").alias("writer"), F.col("id").alias("batch_id")
        )
        self._append(empty_commits_df, f"{self._table}_batches", ["writer"])
        self._append(df.limit(0), self._table, self._keys)
        commits_df = read_jdbc(self._spark, f"{self._url}#{self._table}_batches")
        if not commits_df.filter(
            (F.col("writer") == self._writer) & (F.col("batch_id") == batch_id)
        ).isEmpty():
            return

        df = materialize(df)
        staging = f"{self._table}_{uuid.uuid4().hex[:8]}"
        self._append(df.limit(0), staging, self._keys)
        with closing(
            self._spark._jvm.java.sql.DriverManager.getConnection(self._url)
        ) as connection:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            try:
                self._append(df, staging, self._keys)
                count_result = statement.executeQuery(f"SELECT COUNT(*) FROM {staging}")
                count_result.next()
                # A task lost just after committing is retried, which leaves duplicates in the staging table.
                if count_result.getLong(1) != df.count():
                    raise RuntimeError(
                        f"batch {batch_id} was staged with repeats and must be run again"
                    )
                for sql in self._statements(
                    df.columns,
                    staging,
                    connection.getMetaData().getIdentifierQuoteString(),
                ):
                    statement.executeUpdate(sql)
                statement.executeUpdate(
                    f"INSERT INTO {self._table}_batches VALUES ('{self._writer}', {batch_id:d})"
                )
                connection.commit()
            finally:
                connection.rollback()
                statement.executeUpdate(f"DROP TABLE {staging}")
                connection.commit()

    def read(self) -> DataFrame:
        return read_jdbc(self._spark, self._location)

    def _append(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        key_types = [
            f"{name} {_KEY_TYPE}"
            for name, data_type in df.dtypes
            if name in keys and data_type == "string"
        ]
        options = {"createTableColumnTypes": ", ".join(key_types)} if key_types else {}
        df.write.options(**options).jdbc(self._url, table, mode="append")

    def _statements(
        self, columns: Sequence[str], staging: str, quote: str
    ) -> list[str]:
        """Build standard SQL statements that load the staged rows into the target without using ``MERGE``."""
        target = self._table
        quoted = {name: f"{quote}{name}{quote}" for name in columns}
        column_list = ", ".join(quoted.values())
        insert = (
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging}"
        )
        if not self._keys:
            return [insert]
        join_condition = " AND ".join(
            f"{staging}.{quoted[key]} = {target}.{quoted[key]}" for key in self._keys
        )
        is_staged = f"EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})"
        if not self._add and not self._revise:
            return [f"DELETE FROM {target} WHERE {is_staged}", insert]
        lookups = {
            name: f"(SELECT {staging}.{quoted[name]} FROM {staging} WHERE {join_condition})"
            for name in columns
        }
        assignments = [f"{quoted[name]} = {lookups[name]}" for name in self._revise]
        if self._add:
            assignments.append(
                f"{quoted[self._add]} = {quoted[self._add]} + {lookups[self._add]}"
            )
        return [
            f"UPDATE {target} SET {', '.join(assignments)} WHERE {is_staged}",
            f"{insert} WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {join_condition})",
        ]
