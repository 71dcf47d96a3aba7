"""URL judging, against a plain look-up. The URLs are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from pantry.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged(url: str | None, blocked: set[str]) -> tuple[str, str, str | None, str]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [rule for rule in RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "block" if host + path in blocked else "allow"


@pytest.mark.parametrize("keys_per_filter", [1000, 40])
def test_verdicts_match_a_plain_look_up(spark, keys_per_filter):
    draw = random.Random(2)
    hosts = ["Example.org", "sub.example.org", "notexample.org", "shop.com", "com", "a.net", "b.net", "ÄB.net", "organic"]
    paths = ["", "/", "/es/1", "/en/12", "/fr/x", "/de/y", "/de"] + [f"/page/{k}" for k in range(60)]
    urls = [f"https://{h}{p}{draw.choice(['', '?q=/es/', '#top', '?a#b'])}" for h in hosts for p in paths]
    urls += [None, "", "no scheme", "://", "x://y://z/w", "mailto:a@b.org", urls[0], urls[0]]
    blocked = {f"{h}{p}".lower() for h in ("a.net", "b.net", "shop.com", "gone.net") for p in paths if draw.random() < 0.4} | {""}
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id int, url string, key string, host string")
    listed = spark.createDataFrame([*[(b,) for b in sorted(blocked)], (None,), ("a.net",), ("a.net",)], "key string")
    blocked.add("a.net")
    got = url_filter.judge_urls(pages, listed, keys_per_filter=keys_per_filter)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {k: judged(u, blocked) for k, u in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id int, url string")
    keys = spark.createDataFrame([("a.net/x",)], "key string")
    assert url_filter.judge_urls(pages, keys.limit(0)).first()["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0), keys).count() == 0


def test_no_filter_outgrows_its_limit_beside_a_short_list(spark, monkeypatch):
    sizes = []
    bloom = url_filter._bloom
    monkeypatch.setattr(url_filter, "_bloom", lambda keys, level, bits: sizes.append(bits // url_filter.BITS_PER_KEY) or bloom(keys, level, bits))
    pages = spark.range(20_000).selectExpr("id as page_id", "concat('http://a.net/', id) as url")
    listed = spark.range(100).selectExpr("concat('a.net/', id) as key")
    got = url_filter.judge_urls(pages, listed, keys_per_filter=150)
    assert {r["page_id"] for r in got.where("verdict = 'block'").collect()} == set(range(100))
    assert max(sizes) < 1.5 * 150
