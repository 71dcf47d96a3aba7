"""Quality rules: measures against plain counting, and verdicts that don't depend on the order."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pantry.llm import quality_rules

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes", "n_letterless", "n_capitals")


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(covered),
        sum(a == b for a, b in zip(words, words[1:])),
        sum(not any(c.isalpha() for c in word) for word in words),
        sum(c.isupper() for c in text),
    )


def texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["the", "cat", "Sat", "on", "été", "12.5", "--", "#", "a|b", "DOG", "語"]
    made = []
    for _ in range(150):
        parts = [draw.choice(words) + draw.choice([" ", "  ", "\n", "\t", "\r\n", " \n \n"]) for _ in range(draw.randrange(80))]
        again = draw.randrange(len(parts) + 1)
        made.append("".join(parts + parts[again : again + draw.randrange(40)] * draw.randrange(3)))
    prose = " ".join(f"{draw.choice(['walk', 'tree', 'house', 'river'])}{'abcdefgh'[k % 8]}{'xyz'[k % 3]}" for k in range(300))
    return [*made, None, "", " \n\t", "one", "same line\n" * 50, "word " * 3000, prose]


def test_measures_match_plain_counts(spark):
    rows = texts()
    docs = spark.createDataFrame([*enumerate(rows), (None, "odd key"), (0, rows[0])], "doc_id long, text string")
    got = quality_rules.judge(docs, report=MEASURES, sample_rows=20).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        text = "odd key" if r["doc_id"] is None else rows[r["doc_id"]]
        assert tuple(r[name] for name in MEASURES) == counted(text), text


def test_verdicts_do_not_depend_on_order_or_reported_measures(spark):
    rows = texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "doc_id long, text string, words string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, report=MEASURES).collect()}
    assert kept[len(rows) - 1] and not any(kept[k] for k in range(150, len(rows) - 1))
    assert kept == {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs).collect()}
    good = quality_rules.good_documents(docs)
    assert good.columns == docs.columns
    assert {tuple(r) for r in good.collect()} == {(k, rows[k], "x") for k in kept if kept[k]}
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_cascade_tries_the_best_rate_first_and_only_what_is_needed(spark):
    fails = F.raise_error(F.lit("reached")).cast("boolean")
    verdict = quality_rules.cascade({"late": fails, "early": F.col("id") >= 0}, {"late": 1.0, "early": 9.0})
    assert not spark.range(3).where(verdict).count()
