"""SimHash fingerprints, the trie join and connected components, against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from pantry.llm import simhash
from pantry.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + width]).encode(), 42) for k in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(pairs: list[tuple[int, int]], nodes: set[int]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def top(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "One TWO three", "a b c d e f", "É Straße a b É Straße a b", "x " * 5000])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text) == signed(plain_fingerprint(text))


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_trie_join_finds_all_close_pairs_and_no_others(spark, blocks):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for value in list(values):
        for bits in (1, 3, 4, 5, 6):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    # With one block the walk starts with every bit in front, so its first levels would be wide.
    most = 2 if blocks == 1 else 4
    prints = spark.createDataFrame([(signed(v),) for v in values], "p long")
    found = {tuple(r) for r in simhash.trie_links(prints, "p", most, blocks).collect()}
    ordered = sorted(map(signed, values))
    mask = (1 << 64) - 1
    want = {(a, b) for k, a in enumerate(ordered) for b in ordered[k + 1 :] if ((a ^ b) & mask).bit_count() <= most}
    assert found == want


def test_groups_with_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(3000))
    rows = [(5, "the cat sat on the mat"), (2, "The cat  sat on the MAT"), (2, "something else is written in here"), (9, None), (4, ""), (None, "the cat sat on the mat"), (7, long), (8, long + " more")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, fingerprint int, component string")
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str)
    prints = [signed(plain_fingerprint(text)) for _, text in rows]
    close = [(a, b) for a in range(len(rows)) for b in range(a) if ((prints[a] ^ prints[b]) & ((1 << 64) - 1)).bit_count() <= 4]
    group = roots(close, set(range(len(rows))))
    least = {g: min(rows[k][0] for k in group if group[k] == g and rows[k][0] is not None) for g in set(group.values())}
    assert got == sorted([(rows[k][0], prints[k], least[group[k]]) for k in range(len(rows))], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    chain = [(k, k + 1) for k in range(1000, 1200)]
    star = [(2000, k) for k in range(2001, 2300)]
    loose = [(draw.randrange(300), draw.randrange(300)) for _ in range(150)]
    pairs = [p for p in chain + star + loose if p[0] != p[1]]
    draw.shuffle(pairs)
    links = spark.createDataFrame([*pairs, (7000, 7000), (None, 3), (4, None)], "u long, v long")
    got = connected_components(links, "u", "v").collect()
    want = roots(pairs, {n for p in pairs for n in p})
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want
