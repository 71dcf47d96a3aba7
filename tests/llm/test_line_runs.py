"""Removal of repeated passages, against a search for every run of lines."""

from __future__ import annotations

import random

import pytest

from pantry.llm import line_runs


def without_repeats(docs: dict[int, str], least: int) -> dict[int, str]:
    seen: set[tuple[str, ...]] = set()
    left = {}
    for key in sorted(docs):
        lines = docs[key].split("\n")
        filled = [k for k, line in enumerate(lines) if line.split()]
        gone: set[int] = set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(lines[k] for k in filled[a:b])
                if sum(len(line.split()) for line in run) >= least:
                    gone.update(filled[a:b] if run in seen else ())
                    seen.add(run)
        left[key] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return left


@pytest.mark.parametrize("seed", [1, 2])
def test_same_lines_go_as_by_brute_force(spark, seed):
    draw = random.Random(seed)
    lines = ["a", "b b", "c c c", "d", "e e", "", " ", "f " * 9]
    docs = {k: "\n".join(draw.choices(lines, k=draw.randrange(0, 14))) for k in range(40)}
    docs[40] = docs[3] + "\nnew\n" + docs[3]
    got = line_runs.remove_repeated_runs(spark.createDataFrame(list(docs.items()), "doc_id int, text string"), min_words=6)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == without_repeats(docs, 6)


def test_odd_rows_and_columns(spark):
    passage = "\n".join(f"line {k} of a passage that many documents share" for k in range(8))
    rows = [(3, passage + "\nend"), (1, "start\n\n" + passage), (None, passage), (4, None), (5, ""), (6, passage.replace("\n", "\n \n"))]
    docs = spark.createDataFrame([(a, b, 0, "x") for a, b in rows], "doc_id long, text string, seq int, _gone string")
    got = line_runs.remove_repeated_runs(docs, removed="lost")
    assert got.columns == [*docs.columns, "lost"]
    found = {r["doc_id"]: (r["text"], r["lost"]) for r in got.collect()}
    spaces = "\n".join([" "] * 7)
    assert found == {3: ("end", 8), 1: (rows[1][1], 0), None: (passage, 0), 4: (None, 0), 5: ("", 0), 6: (spaces, 8)}
    assert line_runs.remove_repeated_runs(docs.limit(0)).count() == 0


def test_rows_that_repeat_a_key_are_documents_of_their_own(spark):
    passage, other = ("\n".join(f"{word} {k}" for k in range(30)) for word in ("shared", "unique"))
    rows = [(1, passage), (2, passage + "\nend"), (2, passage + "\nend"), (3, other), (3, passage), (3, "short"), (3, "short"), (None, passage), (None, passage)]
    docs = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id long, text string, _nth int").repartition(3)
    got = line_runs.remove_repeated_runs(docs, removed="lost")
    assert got.columns == [*docs.columns, "lost"]
    found = sorted(((r["doc_id"] or 0, r["text"], r["lost"]) for r in got.collect()))
    assert found == [(0, passage, 0), (0, passage, 0), (1, passage, 0), (2, "", 31), (2, "end", 30), (3, "", 30), (3, "short", 0), (3, "short", 0), (3, other, 0)]
