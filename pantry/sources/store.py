"""Append-only table stores for the run's output tables.

A run appends whole tables and reads the stored daily menus back. Two stores
share one small interface:

- ``FolderStore`` keeps each table as Parquet under one root folder (shared
  storage on a cluster). An append is one Spark write job.
- ``JdbcStore`` appends over JDBC, as a relational database receives the
  tables. It reads the daily menus back, split across tasks by ``menu_id``.

A store can be given base tables: rows already stored before this store was
opened (for example the daily menus of earlier runs). Reading a table returns
its base rows followed by everything appended since.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pantry.session import fresh_name, path_exists


class TableMissing(Exception):
    """The table has never been written."""


class FolderStore:
    """Tables as Parquet folders under ``root``; appends add files, never rewrite them."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))
        self._written.add(name)

    def _read_written(self, name: str) -> DataFrame | None:
        if not path_exists(self.spark, self.path(name)):
            return None
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        written = self._read_written(name)
        base = self.base.get(name)
        if written is None and base is None:
            raise TableMissing(name)
        if written is None:
            return base
        if base is None:
            return written
        return base.unionByName(written.select(*[written[c].cast(t) for c, t in base.dtypes]).toDF(*base.columns))


class JdbcStore:
    """Tables in a relational database reached over JDBC.

    ``options`` holds the connection settings (user, password, driver and so on).
    An append goes to a side table first, in batches of ``batchsize`` rows from
    ``write_partitions`` parallel connections, and from there into the table by one
    statement. So a failed append leaves no row in the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: dict[str, str] | None = None,
        *,
        read_partitions: int = 8,
        write_partitions: int = 8,
        batchsize: int = 10000,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.read_partitions = read_partitions
        self.write_partitions = write_partitions
        self.batchsize = batchsize

    def _write(self, name: str, df: DataFrame) -> None:
        (
            df.write.format("jdbc")
            .options(**self.options)
            .option("url", self.url)
            .option("dbtable", name)
            .option("batchsize", str(self.batchsize))
            .option("numPartitions", str(self.write_partitions))
            .mode("append")
            .save()
        )

    def _execute(self, statement: str) -> None:
        """Run one statement over a connection of its own, which commits it in full or not at all."""
        jvm = self.spark._jvm
        settings = jvm.java.util.Properties()
        for key, value in self.options.items():
            settings.setProperty(key, value)
        if driver := self.options.get("driver"):
            connection = jvm.java.lang.Thread.currentThread().getContextClassLoader().loadClass(driver).newInstance().connect(self.url, settings)
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, df.limit(0))  # makes the table if it is new
        side = fresh_name(f"{name}_new").replace("-", "_")
        try:
            self._write(side, df)
            self._execute(move_rows_sql(side, name, df.columns))
        finally:
            self._execute(f"DROP TABLE IF EXISTS {side}")

    def _query(self, sql: str) -> list:
        return self.spark.read.format("jdbc").options(**self.options).option("url", self.url).option("query", sql).load().collect()

    def read(self, name: str) -> DataFrame:
        """The stored daily menus, read by tasks that get equally many rows each."""
        try:
            last_ids = [r[0] for r in self._query(last_ids_sql(name, self.read_partitions))]
            return self.spark.read.jdbc(self.url, name, predicates=id_ranges(last_ids), properties=self.options)
        except Exception as exc:
            if is_missing_table(str(exc)):
                raise TableMissing(name) from exc
            raise


# Plain names in these statements need no quotes, which databases write differently.


def move_rows_sql(source: str, target: str, columns: list[str]) -> str:
    """SQL that appends all rows of one table to another."""
    names = ", ".join(columns)
    return f"INSERT INTO {target} ({names}) SELECT {names} FROM {source}"


def last_ids_sql(table: str, parts: int) -> str:
    """SQL for the last menu id of each of ``parts`` parts with equally many rows; ids have gaps, so equal steps would not do."""
    dealt = f"SELECT menu_id, NTILE({parts}) OVER (ORDER BY menu_id) AS part FROM {table} WHERE menu_id IS NOT NULL"
    return f"SELECT MAX(menu_id) AS last_id FROM ({dealt}) AS dealt GROUP BY part"


def id_ranges(last_ids: list[int]) -> list[str]:
    """Conditions that send each row to exactly one range; each but the last ends with one of ``last_ids``."""
    ends = sorted({int(i) for i in last_ids})[:-1]
    if not ends:
        return ["1 = 1"]
    between = [f"menu_id > {low} AND menu_id <= {high}" for low, high in zip(ends, ends[1:], strict=False)]
    return [f"menu_id <= {ends[0]} OR menu_id IS NULL", *between, f"menu_id > {ends[-1]}"]


# How MySQL, PostgreSQL and SQLite say that a table does not exist.
_MISSING_TABLE = re.compile(r"Table '[^']+' doesn't exist|relation \"[^\"]+\" does not exist|no such table: ")


def is_missing_table(message: str) -> bool:
    """Whether a database's error says that the table was never made; any other failure must not restart the ids."""
    return _MISSING_TABLE.search(message) is not None
