"""Quality rules for texts, tried in the order that rejects most for the least work.

Each rule is a condition that rejects a text. Their costs differ a thousandfold: comparing two counts
is free, finding repeated windows of words is not. So all rules first run over a small sample,
which gives each one's time and the share of texts that it rejects. The cascade then tries them by
rejections per second, and a text that one rule rejects never meets the next. The sample
changes only the order and so the time taken, never a verdict.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize

_WINDOW = 8
_SAMPLE_CHARS = 5_000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, an empty array for null."""
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":  # splitting at a single letter needs no regular expression
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _paired(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return _bound(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def repeated_words(words: Column) -> Column:
    """How many words stand in windows of eight words that the text has twice or more."""
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = _paired(windows, step)
    whole = F.slice(windows, 1, F.greatest(F.size(words) - (_WINDOW - 1), F.lit(0)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        same = lambda all_, at, other: F.get(all_, at + other)["hash"]
        twice = _bound(placed, lambda p: F.filter(p, lambda x, at: x["hash"].eqNullSafe(same(p, at, -1)) | x["hash"].eqNullSafe(same(p, at, 1))))
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        gaps = _bound(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(_WINDOW)), F.lit(_WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    # Most texts repeat no window, so only the others are sorted.
    return _bound(whole, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules compare, all as long; ``words`` are those of ``text``, which isn't null."""
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(_lines(text)),
        "n_dup_lines": _bound(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(words),
        "n_echoes": F.size(F.filter(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: a == b), lambda same: same)),
        "n_letterless": F.regexp_count(text, F.lit(r"(?:\A|[ \t-\r])[^ \t-\r\p{L}]++(?=[ \t-\r]|\z)")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return {name: value.cast("long") for name, value in found.items()}


def basic_rules(m: Mapping[str, Column]) -> dict[str, Column]:
    """The two rules that need no more than the number of words and of repeated ones."""
    return {"few words": m["n_words"] < 20, "repeated words": 100 * m["n_repeat_words"] > 30 * m["n_words"]}


def rules(m: Mapping[str, Column]) -> dict[str, Column]:
    """All conditions that reject a text, over its measures."""
    return basic_rules(m) | {
        "short words": m["word_chars"] < 3 * m["n_words"],
        "long words": m["word_chars"] > 10 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "echoed words": 5 * m["n_echoes"] > m["n_words"],
        "repeated lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "words without letters": 2 * m["n_letterless"] > m["n_words"],
        "capitals": 2 * m["n_capitals"] > m["word_chars"],
    }


def rejections_per_second(rows: DataFrame, conditions: Mapping[str, Column]) -> dict[str, float]:
    """How many of ``rows`` each condition rejects in a second of its own work."""

    rejected = rows.agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()]).first()

    def seconds(condition: Column) -> float:
        start = time.perf_counter()
        rows.agg(F.count_if(condition)).first()
        return time.perf_counter() - start

    idle = seconds(F.length("text") < 0)
    return {name: rejected[name] / max(seconds(condition) - idle, 1e-3) for name, condition in conditions.items()}


def cascade(conditions: Mapping[str, Column], rates: Mapping[str, float]) -> Column:
    """True if no condition holds; those with the highest rates are tried first, the rest only if needed."""
    first, *others = sorted(conditions, key=lambda name: -rates[name])
    kept = F.when(F.coalesce(conditions[first], F.lit(False)), False)
    for name in others:
        kept = kept.when(F.coalesce(conditions[name], F.lit(False)), False)
    return kept.otherwise(True)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", *, report: tuple[str, ...] = (), sample_rows: int = 500) -> DataFrame:
    """Per row of ``docs``: doc_id, the measures named in ``report``, and ``kept``, false if a rule rejects the text.

    A null or empty text has no words and is rejected. Repeated rows are judged each time, null keys are
    kept, other columns are ignored, and an empty table gives an empty one. The rules' order is
    estimated on the beginnings, ``_SAMPLE_CHARS`` long, of up to ``sample_rows`` texts. Measures that aren't
    reported are only computed for texts that reach a rule on them.
    """
    by_name = measures(F.col("text"), F.col("words"))
    conditions = rules(by_name | {name: F.col(name) for name in report})

    def measured(rows: DataFrame) -> DataFrame:
        return rows.withColumn("words", words_of(F.col("text"))).select("*", *[by_name[name].alias(name) for name in report])

    # A few rows by way of the driver: a limit within a larger plan would take as many from every partition.
    few = docs.select(F.coalesce(F.left(text, F.lit(_SAMPLE_CHARS)), F.lit("")).alias("text")).limit(sample_rows).collect()
    listed = F.from_json(F.lit(json.dumps([r["text"] for r in few])), "array<string>")
    sample = docs.sparkSession.range(1).select(F.explode(listed).alias("text"))
    rates = rejections_per_second(materialize(measured(sample)), conditions)
    texts = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return measured(texts).select("doc_id", *report, cascade(conditions, rates).alias("kept"))


def good_documents(docs: DataFrame, text: str = "text", *, sample_rows: int = 500) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns; see ``judge``."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return judge(rows, "row", "text", sample_rows=sample_rows).where("kept").select("doc_id.*")
