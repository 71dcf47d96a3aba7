"""Personal data in texts: fixed formats, and identifiers learnt from the company they keep.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed formats. They are also
the seeds of a bootstrap, along with long values that look random, such as keys and tokens, which count
for a little less: the words around them become patterns, tokens with three digits or more and
numbers written in groups are instances, and both are scored on the graph that links them. A pattern is as good as the share of
known identifiers among its instances, and an instance is as good as its patterns together. Those
that only good patterns surround are reported as kind ``other``, and count as known from then on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize

KINDS = ("email", "ip", "card", "phone")

_LOCAL = r"[A-Za-z0-9._%+-]"
_FORMATS = {
    "email": (_LOCAL, rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
}
# A match that starts inside a run of its first characters could have started earlier, unless the
# last match ended there. Skipping such starts keeps the search linear on endless runs.
_PATTERNS = {kind: (re.compile(body), re.compile(f"(?<!{first}){body}")) for kind, (first, body) in _FORMATS.items()}
_PATTERNS["phone"] = (_PATTERNS["phone"][0],) * 2
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"""[^\s"'`=:;,!?()<>|\[\]{}]+""")
#: What a value that looks random counts as a seed; those in fixed formats count 1.
RANDOM_SEED = 0.9
_RANDOM_CHARS, _RANDOM_TURNS = 16, 5
_TURN = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
_LETTER = re.compile(r"[^\W\d_]")
_UNIT = re.compile(r"\w+|[^\w\s]")
_REACH = 60

_ROW = "row long, doc_id {id}, counts array<int>, base string, seen array<struct<start:int,end:int,item:string,seed:double,patterns:array<string>>>"


def _is_card(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    return kind == "email" or (_is_card(digits) if kind == "card" else 8 <= len(digits) <= 15)


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match in a fixed format, by kind and start."""
    spans: list[tuple[str, int, int]] = []
    digits = _DIGIT.search(text) is not None
    for kind, (here, later) in _PATTERNS.items():
        if ("@" not in text) if kind == "email" else not digits or (kind == "phone" and "+" not in text):
            continue
        at = 0
        while match := here.match(text, at) or later.search(text, at):
            at = match.end()
            if _valid(kind, match[0]):
                spans.append((kind, match.start(), at))
    return spans


def looks_random(value: str) -> bool:
    """Whether letters and digits take turns as in keys, tokens and checksums."""
    return len(value) >= _RANDOM_CHARS and len(_TURN.findall(value)) >= _RANDOM_TURNS


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two and the three units before a span, the two after it, and the nearest one on each side; one must be a word."""
    shape = lambda units: [_DIGIT.sub("0", u.lower()) for u in units]
    left = shape(_UNIT.findall(text[max(0, start - _REACH) : start])[-3:])
    right = shape(_UNIT.findall(text[end : end + _REACH])[:2])
    found = [f"{' '.join(left[-size:])} *" for size in (2, 3) if len(left) >= size]
    found += [f"* {' '.join(right)}"] if len(right) == 2 else []
    found += [f"{left[-1]} * {right[0]}"] if left and right else []
    return [pattern for pattern in found if _LETTER.search(pattern)]


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Tokens and groups of them, such as 030 123 45 67, that have 6 to 64 characters and 3 digits or more."""

    def long_enough(group: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        whole = [(group[0][0], group[-1][1])] if len(group) > 1 else []
        for a, b in whole + group:
            if 6 <= b - a <= 64 and len(_DIGIT.findall(text, a, b)) >= 3:
                yield a, b

    group: list[tuple[int, int]] = []
    for match in _TOKEN.finditer(text):
        if not _DIGIT.search(match[0]):
            continue
        start = match.start()
        if group and text[group[-1][1] : start] != " ":
            yield from long_enough(group)
            group = []
        group.append((start, start + len(match[0].rstrip(".#$%&*"))))
    if group:
        yield from long_enough(group)


def _instances(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """Seeds, and all else that could be an identifier."""
    if not _DIGIT.search(text):
        return [(a, b, text[a:b], 1.0, _patterns(text, a, b)) for _, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    found = [(a, b, text[a:b], 1.0, _patterns(text, a, b)) for a, b in taken]
    at = 0
    for start, end in _candidates(text):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if all(b <= start or a >= end for a, b in taken[at : at + 4]):
            found.append((start, end, text[start:end], RANDOM_SEED * looks_random(text[start:end]), _patterns(text, start, end)))
    return found


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    min_support: float = 3.0,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of spans of each fixed format, ``base`` and ``spans``.

    Spans are written kind:start:end in code points, end exclusive, ordered by kind and start and
    joined by commas; ``base`` has those in fixed formats, ``spans`` also the learnt ones. A null
    text counts as empty and has no spans. Repeated rows are kept, each with its own result, and
    other columns are ignored. A pattern needs ``min_support`` known identifiers and the
    share ``min_confidence`` of them among all its instances; an instance needs that confidence too.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                value = value or ""
                spans = find_formats(value)
                counts = [sum(kind == k for k, _, _ in spans) for kind in KINDS]
                found.append((counts, ",".join(f"{k}:{a}:{b}" for k, a, b in spans), _instances(value, spans)))
            columns = pd.DataFrame(found, columns=["counts", "base", "seen"], index=batch.index)
            columns["seen"] = [[dict(zip(("start", "end", "item", "seed", "patterns"), s, strict=True)) for s in seen] for seen in columns["seen"]]
            yield pd.concat([batch[["row", "doc_id"]], columns], axis=1)

    found = materialize(rows.mapInPandas(search, _ROW.format(id=rows.schema["doc_id"].dataType.simpleString())))
    seen = found.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    learnt = _learn(seen, min_support, min_confidence)
    extra = seen.where("seed < 1").join(learnt, "item")
    so_far = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    extra = extra.withColumn("upto", F.max("end").over(so_far)).where("upto is null or upto < end")  # not the parts of a learnt group
    extra = extra.select("row", F.struct("start", "end").alias("span"))
    extra = extra.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("extra"))
    write = F.transform("extra", lambda s: F.concat_ws(":", F.lit("other"), s["start"], s["end"]))
    counts = [F.col("counts")[i].cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.join(extra, "row", "left").select("doc_id", *counts, "base", _joined("base", F.coalesce(F.array_join(write, ","), F.lit(""))).alias("spans"))


def _joined(first: str, second: Column) -> Column:
    return F.array_join(F.filter(F.array(F.col(first), second), lambda s: s != ""), ",")


def _learn(seen: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Items in no fixed format that score at least ``min_confidence`` once no round adds any."""
    edges = seen.select("item", F.explode("patterns").alias("pattern"), "seed").groupBy("pattern", "item").agg(F.max("seed").alias("seed"))
    edges = materialize(edges)
    known, size, before = None, 0, -1
    while size > before:
        scored = edges.withColumn("score", F.lit(0.0)) if known is None else edges.join(known, "item", "left")
        scored = scored.withColumn("score", F.greatest("seed", F.coalesce("score", F.lit(0.0))))
        patterns = scored.groupBy("pattern").agg(F.sum("score").alias("good"), F.count(F.lit(1)).alias("all"))
        # One doubtful instance is added to each, so that no pattern is ever certain.
        patterns = patterns.withColumn("confidence", F.col("good") / (F.col("all") + 1.0))
        patterns = patterns.where((F.col("good") >= min_support) & (F.col("good") >= min_confidence * F.col("all"))).select("pattern", "confidence")
        doubt = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        known = edges.where("seed < 1").join(patterns, "pattern").groupBy("item").agg((1 - doubt).alias("score"))
        known = materialize(known.where(F.col("score") >= min_confidence))
        before, size = size, known.count()
    return known.select("item")
