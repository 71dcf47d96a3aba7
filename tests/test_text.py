"""Delimited text files."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from pantry.session import fresh_folder
from pantry.sources import text


@pytest.fixture
def short_ranges(spark):
    """Files are dealt to tasks in pieces of 2000 bytes, so that many begin inside a value."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("2000", "0"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def written(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="pantry-text-")
    for name, content in files.items():
        with open(os.path.join(folder, name), "w", encoding="UTF-8", newline="") as out:
            out.write(content)
    return folder


def test_written_values_come_back_unchanged(spark):
    rows = [(" Keto", "a,b"), ("Keto ", 'say "hi"'), ("Keto", "  x  ")]
    folder = fresh_folder(spark, "text")
    text.write_delimited(spark.createDataFrame(rows, "diet string, note string"), folder)
    assert sorted(map(tuple, text.read_delimited_strings(spark, folder).collect())) == sorted(rows)


def test_many_tasks_read_values_with_line_breaks(spark, short_ranges):
    draw = random.Random(8)
    parts = ["a", "é ", '"', ",", "\n", "\r\n", "\n\n", "x" * 40, "\t", " ", '"\n', "\n,"]
    rows = [(str(k), "".join(draw.choice(parts) for _ in range(draw.randrange(12))) or None, f"end {k}") for k in range(300)]
    rows += [("300", "\n".join(["a long value"] * 200), "end"), ("301", '"\n' * 300, None)]
    folder = fresh_folder(spark, "text")
    text.write_delimited(spark.createDataFrame(rows, "id string, `a-b` string, c string").coalesce(2), folder)
    found = text.read_delimited_strings(spark, folder, multi_line=True)
    assert found.columns == ["id", "a-b", "c"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_quotes_inside_plain_values_and_other_line_ends(spark, short_ranges):
    body = "".join(f'{k}\t5" pizza\t"two\r\nlines"\r\n\r\n{k}\tshort\r\n' for k in range(100))
    folder = written({"export.tsv": "id\tname\tnote\r\n" + body})
    found = text.read_export_text(spark, folder, multi_line=True)
    assert dict(found.dtypes) == {"id": "int", "name": "string", "note": "string"}
    want = [r for k in range(100) for r in ((k, '5" pizza', "two\r\nlines"), (k, "short", None))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_lines_are_numbered_by_file_name_and_place(spark, short_ranges):
    line = lambda name, k: f'{name}{k},"note\n{k}"\n'
    small, large = ("".join(line(name, k) for k in range(n)) for name, n in (("a", 3), ("b", 90)))
    folder = written({"2.csv": "rule,note\n" + large, "1.csv": "rule,note\n" + small, "3.csv": "rule,note\n"})
    found = text.read_numbered_lines(spark, folder, "line_no").orderBy("line_no").collect()
    assert [r["rule"] for r in found] == [f"a{k}" for k in range(3)] + [f"b{k}" for k in range(90)]
    assert [r["line_no"] for r in found] == list(range(1, 94))


def test_text_is_split_into_records_in_one_pass(spark, short_ranges, monkeypatch):
    frame, passes = type(spark.range(0)), []
    split = frame.mapInPandas
    monkeypatch.setattr(frame, "mapInPandas", lambda self, *args, **kwargs: passes.append(self) or split(self, *args, **kwargs))
    # Plain lines, values that go on over several ranges, and one that is never closed.
    body = [f"{k},plain {k}" for k in range(400)] + [f'{k},"{"line" + chr(10)}{"x" * 90}"' for k in range(400, 500)]
    body += ['500,"' + "\n".join(f"no quote {k}" for k in range(600)) + '"', *(f"{k},plain" for k in range(501, 700)), '700,"open\nend']
    folder = written({"a.csv": "id,note\n" + "\n".join(body), "b.csv": "id,note\n701,next file\n"})
    found = {int(r["id"]): r["note"] for r in text.read_delimited_strings(spark, folder, multi_line=True).collect()}
    assert len(passes) == 1
    assert sorted(found) == list(range(702)) and found[7] == "plain 7" and found[450] == "line\n" + "x" * 90
    assert found[500] == "\n".join(f"no quote {k}" for k in range(600)) and found[699] == "plain" and found[701] == "next file"
