"""Personal data in fixed formats and learnt ones. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from math import prod

import pytest

from pantry.llm import personal_data

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def allowed(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        twice = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(twice) + sum(digits[::-2])) % 10 == 0
    return True


def test_formats_match_plain_patterns():
    draw = random.Random(1)
    hits = dict.fromkeys(FORMATS, 0)
    for alphabet in ("a1.@-", "12.", "0123456789 -", "+12 ().-a", "+0123456789 ."):
        for _ in range(4000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(45)))
            want = [(kind, m.start(), m.end()) for kind, form in FORMATS.items() for m in re.finditer(form, text) if allowed(kind, m[0])]
            assert personal_data.find_formats(text) == want, text
            for kind, _, _ in want:
                hits[kind] += 1
    assert min(hits.values()) > 50


def test_long_runs_take_no_longer():
    text = "1" * 300_000 + " " + "a" * 300_000 + " " + "+1" * 100_000
    assert personal_data.find_formats(text) == []


def test_identifiers_are_learnt_from_their_context(spark):
    docs = [(k, f"Please call me at +49 30 55500{k:03d} tomorrow morning.") for k in range(30)]
    docs += [(100, "Please call me at 030-555-0199 tomorrow morning."), (101, "The order 4711-2024 shipped in 2023-04-05."), (102, None), (102, None), (None, "mail to joe@example.org"), (103, "")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, spans string, row int")
    found = personal_data.find_personal_data(frame).collect()
    assert len(found) == len(docs)
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert spans[0] == "phone:18:33"
    assert spans[100] == "other:18:30"
    assert [spans[k] for k in (101, 102, 103)] == ["", "", ""] and spans[None] == "email:8:23"
    assert {r["doc_id"]: r["n_phone"] for r in found}[5] == 1
    assert personal_data.find_personal_data(frame.limit(0)).count() == 0


def test_identifiers_in_groups_are_learnt_whole(spark):
    docs = [(k, f"Please call me at +49 30 55500{k:03d} tomorrow morning.") for k in range(40)]
    groups = ["030 123 45 67", "0171 2345678", "DE00 3704 0044 0532 0130 00"]
    docs += [(100 + k, f"Please call me at {group} tomorrow morning.") for k, group in enumerate(groups)]
    found = personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).where("doc_id >= 100").collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {100 + k: f"other:18:{18 + len(group)}" for k, group in enumerate(groups)}


def test_learning_goes_on_until_nothing_is_added(spark):
    around = ["call me at {} tomorrow morning", "the badge of {} opens doors", "write down {} before lunch", "member number {} has paid"]
    groups = [[f"+49 30 55500{k:03d}" for k in range(480)]] + [[f"AB{level}-{k:04d}" for k in range(size)] for level, size in enumerate((110, 24, 5, 1))]
    texts = [form.format(item) for form, known, new in zip(around, groups[:-1], groups[1:], strict=True) for item in known + new]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in found if not r["spans"]] == []


def test_random_looking_values_are_found_where_they_recur(spark):
    draw = random.Random(7)
    value = lambda: "".join(draw.choices("0123456789abcdef", k=40))  # no real keys
    docs = [(k, f'word{k} token = "{value()}" other{k}') for k in range(30)]
    docs += [(100, 'use token = "joe77788" here'), (101, f"built from {value()} last week"), (102, "in 2020 there were 123456 of them")]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(found[k] == f"other:{14 + len(str(k))}:{54 + len(str(k))}" for k in range(30))
    assert [found[k] for k in (100, 101, 102)] == ["other:13:21", "", ""]


def scored(edges: set[tuple[str, str, float]], support: float, confidence: float) -> set[str]:
    """The bootstrap in plain Python: patterns by their items, items by their patterns, until nothing is new."""
    learnt: dict[str, float] = {}
    while True:
        items = defaultdict(list)
        for item, pattern, seed in edges:
            items[pattern].append(max(seed, learnt.get(item, 0.0)))
        trust = {p: sum(s) / (len(s) + 1) for p, s in items.items() if sum(s) >= support and sum(s) >= confidence * len(s)}
        doubts = defaultdict(list)
        for item, pattern, seed in edges:
            if seed < 1 and pattern in trust:
                doubts[item].append(1 - trust[pattern])
        now = {item: 1 - prod(d) for item, d in doubts.items() if 1 - prod(d) >= confidence}
        if len(now) <= len(learnt):
            return set(now)
        learnt = now


@pytest.mark.parametrize("seed", range(3))
def test_scores_match_plain_python(spark, seed):
    draw = random.Random(seed)
    kinds = {f"item{k}": draw.choices([1.0, 0.9, 0.0], [6, 2, 1])[0] for k in range(120)}
    rows = [(item, kind, draw.sample([f"p{k}" for k in range(25)], draw.randrange(1, 4))) for item, kind in kinds.items()]
    edges = {(item, pattern, kind) for item, kind, patterns in rows for pattern in patterns}
    seen = spark.createDataFrame(rows, "item string, seed double, patterns array<string>")
    want = scored(edges, 3.0, 0.8)
    assert want and {r["item"] for r in personal_data._learn(seen, 3.0, 0.8).collect()} == want
