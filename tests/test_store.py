"""SQL and error messages of the database store, without a database."""

from __future__ import annotations

import random

import duckdb
import pytest

from pantry.sources.store import JdbcStore, id_ranges, is_missing_table, last_ids_sql, move_rows_sql


@pytest.mark.parametrize("ids", [[], [7], [5] * 40, [*range(100), *range(10**6, 10**6 + 60), None, None], random.Random(1).choices(range(10**9), k=500)])
def test_ranges_hold_every_row_once_and_equally_many(ids):
    con = duckdb.connect()
    con.execute("CREATE TABLE menus (menu_id BIGINT)")
    con.executemany("INSERT INTO menus VALUES (?)", [[i] for i in [*ids, None]])
    ranges = id_ranges([r[0] for r in con.execute(last_ids_sql("menus", 4)).fetchall()])
    sizes = [con.execute(f"SELECT count(*) FROM menus WHERE {where}").fetchall()[0][0] for where in ranges]
    assert sum(sizes) == len(ids) + 1
    if len(set(ids)) > 100:
        assert len(sizes) == 4 and max(sizes) - min(sizes) <= 4


def test_moved_rows_keep_their_columns():
    con = duckdb.connect()
    con.execute("CREATE TABLE stored (a INT, b TEXT)")
    con.execute("CREATE TABLE fresh (b TEXT, a INT)")
    con.execute("INSERT INTO fresh VALUES ('x', 1)")
    con.execute(move_rows_sql("fresh", "stored", ["b", "a"]))
    assert con.execute("SELECT * FROM stored").fetchall() == [(1, "x")]


class RecordingStore(JdbcStore):
    """Notes what would be done, and fails to write side tables if told so."""

    def __init__(self, spark, broken: bool):
        super().__init__(spark, "jdbc:none:")
        self.broken, self.done = broken, []

    def _write(self, name, df):
        self.done.append(("write", name, df.count()))
        if self.broken and name != "menus":
            raise OSError("connection lost")

    def _execute(self, statement):
        self.done.append((statement.split()[0], statement.split()[-1]))


def test_rows_reach_the_table_only_when_all_are_written(spark):
    store = RecordingStore(spark, broken=False)
    store.append("menus", spark.range(5))
    side = store.done[1][1]
    assert store.done == [("write", "menus", 0), ("write", side, 5), ("INSERT", side), ("DROP", side)]
    store = RecordingStore(spark, broken=True)
    with pytest.raises(OSError, match="lost"):
        store.append("menus", spark.range(5))
    assert [step[0] for step in store.done] == ["write", "write", "DROP"]


@pytest.mark.parametrize(
    "message, missing",
    [
        ("java.sql.SQLSyntaxErrorException: Table 'planner.daily_menus' doesn't exist", True),
        ('org.postgresql.util.PSQLException: ERROR: relation "daily_menus" does not exist', True),
        ("java.lang.ClassNotFoundException: driver not found", False),
        ("Access denied: user 'planner' does not exist", False),
        ('ERROR: column "menu_id" does not exist', False),
    ],
)
def test_only_a_missing_table_counts_as_one(message, missing):
    assert is_missing_table(message) is missing
