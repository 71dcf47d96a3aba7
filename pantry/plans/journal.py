"""Weekly runs under a name: broken off at any point and started again, each run appends its rows once.

The journal is a folder of small files beside the tables. A run first reserves its menu ids, then notes each
table once it is written in full, and last of all notes that it is complete. Readers only look at
complete runs, so they see all four tables of a run or none. Every note is a file that can be created only once,
which also keeps two runs at the same time from taking the same ids.

| Folder | One file for each | Its text |
| --- | --- | --- |
| ``ids`` | range of menu ids, named by the first | the last id and the run |
| ``outcomes/<run>`` | table that the run has written | its folder and number of rows |
| ``complete`` | run that has written all tables | - |

Beside its four tables a run writes the heads of the diet pools, so that the catalogue isn't made again when it goes on.
"""

from __future__ import annotations

import json
import re
import time
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pantry.operators import menus
from pantry.plans import run as run_plan
from pantry.schemas import DAILY_TABLE, PRODUCTS_TABLE
from pantry.session import create_note, fresh_name, read_notes
from pantry.sources.store import TableMissing

#: How long a note may take from its creation until its text can be read.
_PATIENCE_SECONDS = 60
#: The products that a run's menus can pick, by diet pool.
_HEADS = "pool_heads"


class RunJournal:
    """Tables that named runs append to, under the folder ``root``; ``base`` holds rows stored before."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    def _notes(self, folder: str) -> dict[str, dict]:
        """The notes in a folder, once all of them can be read."""
        until = time.monotonic() + _PATIENCE_SECONDS
        while "" in (found := read_notes(self.spark, f"{self.root}/{folder}")).values():
            if time.monotonic() > until:
                raise RuntimeError(f"a note in {self.root}/{folder} was begun but never written; remove the empty file")
            time.sleep(0.2)
        return {name: json.loads(note) for name, note in found.items() if not name.startswith((".", "_"))}

    def _note(self, path: str, **values) -> bool:
        return create_note(self.spark, f"{self.root}/{path}", json.dumps(values))

    def complete_runs(self) -> list[str]:
        return sorted(self._notes("complete"))

    def outcomes(self, name: str) -> dict[str, dict]:
        """By table, the folder and the number of rows of what a run has written so far, complete or not."""
        return self._notes(f"outcomes/{name}")

    def read(self, table: str, *, runs: list[str] | None = None) -> DataFrame:
        """The table's rows: those stored before and those of all complete runs, or only those of ``runs``."""
        parts = [self.base[table]] if runs is None and table in self.base else []
        folders = [self.outcomes(name)[table]["folder"] for name in self.complete_runs() if runs is None or name in runs]
        if folders:
            parts.append(self.spark.read.parquet(*folders))
        if not parts:
            raise TableMissing(table)
        first, *others = parts
        return reduce(DataFrame.unionByName, [p.select(*[p[c].cast(t).alias(c) for c, t in first.dtypes]) for p in others], first)

    def has_ids(self, name: str) -> bool:
        """Whether a run has reserved its menu ids."""
        return any(note["run"] == name for note in self._notes("ids").values())

    def reserve_ids(self, name: str, first: int, count: int) -> int:
        """The first of ``count`` menu ids that are this run's alone; the same again when the run is started again."""
        while True:
            taken = self._notes("ids")
            for start, note in taken.items():
                if note["run"] == name:
                    if note["count"] != count:
                        raise ValueError(f"run {name} began with {note['count']} menus, and now has {count}")
                    return int(start)
            start = max([first, *(note["last"] + 1 for note in taken.values())])
            menus.check_id_range(start, count // 7)
            if self._note(f"ids/{start:010d}", last=start + max(count, 1) - 1, count=count, run=name):
                return start

    def append(self, name: str, table: str, rows: DataFrame) -> None:
        """Write a run's rows of one table, unless that has been done; what a broken attempt left is never read."""
        if table in self.outcomes(name):
            return
        folder, written = f"{self.root}/tables/{table}/{fresh_name(name)}", Observation()
        rows.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        self._note(f"outcomes/{name}/{table}", folder=folder, rows=written.get["rows"])

    def finish(self, name: str) -> None:
        self._note(f"complete/{name}")


def named_run(
    journal: RunJournal, name: str, export: DataFrame, rules: DataFrame, user_rows: DataFrame, *, seed: int, stop_after: int | None = None
) -> DataFrame:
    """Start the weekly run ``name``, or go on with it where it broke off: table_name, rows_appended and status.

    A complete run isn't done again. One that goes on needs the inputs and the seed that it began with. ``stop_after``
    breaks the run off after so many tables, to rehearse an outage; the others have the status ``pending``.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(f"a run's name has letters, digits, dots, dashes and underscores only, not {name!r}")
    if name not in journal.complete_runs():
        stored_daily = heads = None
        if not journal.has_ids(name):
            try:
                stored_daily = journal.read(DAILY_TABLE)
            except TableMissing:
                pass
        written = journal.outcomes(name)
        if _HEADS in written and PRODUCTS_TABLE in written:
            heads = journal.spark.read.parquet(written[_HEADS]["folder"])
        run = run_plan.prepare_run(
            export, rules, user_rows, stored_daily, seed=seed, reserve_ids=lambda first, count: journal.reserve_ids(name, first, count), heads=heads
        )
        journal.append(name, _HEADS, run.heads)
        for table, rows in run.tables:
            if table in run_plan.TABLES[:stop_after]:
                journal.append(name, table, rows)
        if stop_after is None or stop_after >= len(run_plan.TABLES):
            journal.finish(name)
    return run_report(journal, name)


def run_report(journal: RunJournal, name: str) -> DataFrame:
    """What a run has appended so far, read from the journal: table_name, rows_appended and status."""
    outcomes = journal.outcomes(name)
    rows = [(table, outcomes[table]["rows"], "ok") if table in outcomes else (table, 0, "pending") for table in run_plan.TABLES]
    return journal.spark.createDataFrame(rows, "table_name string, rows_appended long, status string")


def visible_rows(journal: RunJournal, name: str) -> dict[str, int]:
    """How many rows of a run a reader finds in each table."""
    if name not in journal.complete_runs():
        return dict.fromkeys(run_plan.TABLES, 0)
    return {table: journal.read(table, runs=[name]).count() for table in run_plan.TABLES}
