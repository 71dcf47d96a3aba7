"""Packing into training sequences: a round trip through the tokenizer, and cuts against brute force."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from pantry.llm import jobs, packing


def test_every_token_lies_in_one_piece(spark):
    draw = random.Random(4)
    words = "The bakery sells bread, CAFÉ crème and 12.5 kg of flour. Why? <|endoftext|> Straße 日本語 end! x-y http://a.b/c".split(" ")
    texts = {k: " ".join(draw.choices(words, k=draw.choice([0, 1, 30, 400, 3000]))) for k in range(60)}
    texts |= {60: None, 61: "", 62: " \n\t ", 63: "a" * 20_000, 64: "no end of sentence " * 3000}
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in texts.items()], "doc_id long, text string, start int, ids string").repartition(3)
    rows = packing.pack(docs, jobs.tokenizer_path()).collect()
    plain = Tokenizer.from_file(jobs.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert len(r["ids"]) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    assert pieces.keys() == texts.keys()
    for key, own in pieces.items():
        own.sort(key=lambda r: r["start"])
        ids = [i for r in own for i in r["ids"]]
        assert ids == [*plain.encode(texts[key] or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        size = sum(r["length"] for r in own)
        assert [r["offset"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist() and size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding < 0.02 * sum(r["length"] for r in rows)
    assert packing.pack(docs.limit(0), jobs.tokenizer_path()).count() == 0


def test_cuts_are_the_cheapest():
    draw = random.Random(8)
    for _ in range(300):
        limit = draw.randrange(5, 40)
        places = np.cumsum([draw.randrange(1, limit) for _ in range(draw.randrange(1, 25))]).tolist()
        costs = [draw.choice([0, 4, 32]) for _ in places]
        least = {0: 0}
        for place, cost in zip(places, costs, strict=True):
            least[place] = min(least[p] + limit - (place - p) + cost for p in least if place - p <= limit)
        cuts = packing.best_cuts(places, costs, limit)
        cost_at = dict(zip(places, costs, strict=True))
        assert max(b - a for a, b in zip([0, *cuts], cuts)) <= limit
        assert sum(limit - (b - a) + cost_at[b] for a, b in zip([0, *cuts], cuts)) == least[cuts[-1]]


def test_long_sentences_can_be_cut_inside():
    places, costs = packing.possible_cuts(1000, np.array([10, 20, 1000]))
    assert places[0] == 10 and places[-1] == 1000 and np.diff(places).max() <= packing.LONG_SENTENCE
    assert costs[-1] == packing.DOCUMENT_CUT and costs[0] == packing.SENTENCE_CUT and set(costs[2:-1]) == {packing.BROKEN_CUT}
