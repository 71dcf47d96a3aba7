"""Packing of tokenised documents into training sequences, in their order.

Tokens stay in the order of the corpus; only the cuts between sequences are chosen. Cuts belong at
the end of a document or sentence, so a sequence may end a little early and is padded. The best
cuts minimise padding plus a penalty for each cut, by dynamic programming over the possible cuts:
the best way to reach a cut comes from the cheapest one less than a sequence before it, which a
monotone queue keeps at hand.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 1
#: What a cut costs, in tokens of padding: after a document, after a sentence, within one.
DOCUMENT_CUT, SENTENCE_CUT, BROKEN_CUT = 0, 4, 32
#: Sentences longer than this many tokens may be cut inside, at every 32nd token.
LONG_SENTENCE, BROKEN_STEP = 256, 32
_STRETCH = 64
_KNOWN_WORDS = 600_000
#: New words are encoded this many at a time, with a control character between them where words may have inner breaks.
_JOINED, _BETWEEN = 2000, "\x01"
#: The tokenizer never joins a letter to a mark after it, so a space between them changes nothing.
#: Apostrophes (as in "it's") stay, and so do letters that Unicode might still take apart.
_LETTERS = "a-zà-öø-ÿ"
_LETTER_AND_MARK = rf"([{_LETTERS}])([!-&(-/:-@\[-`{{-~])"
#: Characters of text that are encoded together: more find more words alike, fewer take less memory.
_PORTION = 2_000_000


class WordTokenizer:
    """Token ids of texts under a byte-level tokenizer that never joins text across white space.

    Every distinct word is encoded once and remembered. When the memory is full, further words
    are encoded anew in each batch; by then the frequent ones are known.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in {".", "!", "?"}]] = True
        self.ends_word = np.zeros(len(self.closes), bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        (self.mark,) = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters alone in one row, and how many each has: only their last token ends a word."""
        ids = self._encode_joined(words, " ")
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words."""
        if pc.any(pc.match_substring(words, _BETWEEN)).as_py():
            alone = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
            return np.concatenate(alone).astype(np.uint32), np.fromiter(map(len, alone), np.int64, len(alone))
        ids = self._encode_joined(words, f" {_BETWEEN} ")
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_joined(self, words: pa.Array, between: str) -> np.ndarray:
        """One text of many words takes far less time than many texts of one word."""
        texts = [between.join(words[k : k + _JOINED].to_pylist()) + between for k in range(0, len(words), _JOINED)]
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids with the end mark, and the places after its sentences."""
        whole = pa.array(texts, pa.large_string())
        # Lower case makes more words alike; the names of special tokens keep theirs.
        apart = pc.replace_substring_regex(pc.ascii_lower(whole), _LETTER_AND_MARK, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, "<|"), whole, apart))
        coded = words.flatten().dictionary_encode()
        found = pc.index_in(coded.dictionary, self.words)
        fresh = coded.dictionary.filter(found.is_null())
        letters = pc.match_substring_regex(fresh, f"^[{_LETTERS}]+$")
        order = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")
        place = found.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.words) + np.argsort(order)
        coded_fresh = self._encode_letters(fresh.filter(letters)), self._encode_words(fresh.filter(pc.invert(letters)))
        fresh_ids, fresh_sizes = map(np.concatenate, zip(*coded_fresh, strict=True))
        # The ids of all words stand in one row, from which those of each word are copied in text order.
        pool, sizes = np.append(self.ids, fresh_ids), np.append(self.sizes, fresh_sizes)
        if len(self.words) + len(fresh) <= _KNOWN_WORDS:
            self.words, self.ids, self.sizes = pa.concat_arrays([self.words, fresh.take(pa.array(order))]), pool, sizes
        codes = place[coded.indices.to_numpy()]
        upto = np.append(0, np.cumsum(sizes[codes]))
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[codes] - upto[:-1], sizes[codes]) + np.arange(upto[-1])]
        bounds = upto[words.offsets.to_numpy()]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = ids[begin:end]
            yield np.append(own, np.uint32(END_OF_DOCUMENT)), np.flatnonzero(self.closes[own]) + 1


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps the words that it knows from task to task."""
    return WordTokenizer(path)


def possible_cuts(size: int, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a document of ``size`` tokens may be cut, its end included, and their costs; ``sentence_ends`` ascend."""
    places = np.append(sentence_ends[sentence_ends < size], size)
    costs = np.where(places == size, DOCUMENT_CUT, SENTENCE_CUT)
    begins = np.append(0, places[:-1])
    long = np.flatnonzero(places - begins > LONG_SENTENCE)
    if len(long):
        broken = np.concatenate([np.arange(begins[k] + BROKEN_STEP, places[k], BROKEN_STEP) for k in long])
        order = np.argsort(np.append(places, broken), kind="stable")
        places, costs = np.append(places, broken)[order], np.append(costs, np.full(len(broken), BROKEN_CUT))[order]
    return places, costs


def best_cuts(places: list[int], costs: list[int], limit: int) -> list[int]:
    """The cheapest cuts up to one in the last ``limit`` tokens, at most ``limit`` apart.

    ``places`` ascend and are at most ``limit`` apart, counted from 0.
    """
    best, before = [0], [-1]
    at = [0, *places]
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (best + place, index), ascending in both
    for k, (place, cost) in enumerate(zip(places, costs, strict=True), 1):
        while at[queue[0][1]] < place - limit:
            queue.popleft()
        key, start = queue[0]
        total = key + limit - place + cost
        best.append(total)
        before.append(start)
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, k))
    # Of the last cuts, the one with the least waste for the tokens it has used.
    k = min((i for i in range(1, len(at)) if at[i] > at[-1] - limit), key=lambda i: (best[i] / at[i], -at[i]))
    cuts = []
    while k > 0:
        cuts.append(at[k])
        k = before[k]
    return cuts[::-1]


def _halves(size: int) -> list[int]:
    """A number as descending powers of two."""
    return [1 << bit for bit in range(size.bit_length() - 1, -1, -1) if size >> bit & 1]


def pack(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", *, limit: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pack all texts into sequences of at most ``limit`` tokens; one row per piece of a document.

    Columns: doc_id, start and length of the piece within its document's tokens, ids_crc32 of its
    ids as little-endian 32-bit numbers, doc_tokens, sequence_id, offset within the sequence, and
    the ids themselves unless ``with_ids`` is off. Every document ends with an end mark, so a null or empty text has one token.
    Partitions are packed where they lie, with no shuffle, and the rest of each is cut into powers of
    two, which need no padding. Repeated rows are packed each time; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # (doc_id, first token not yet packed, ids, cuts, costs)
        waiting = 0

        def cut(lengths: list[int]) -> pd.DataFrame:
            """Move the next tokens into sequences of these lengths."""
            nonlocal sequence, waiting
            pieces, taken = [], 0
            for length in lengths:
                offset = 0
                while offset < length:
                    doc_id, start, ids, places, costs = held[taken]
                    size = min(length - offset, len(ids) - start)
                    piece = ids[start : start + size]
                    pieces.append((doc_id, start, size, zlib.crc32(piece.astype("<u4", copy=False).tobytes()), len(ids), sequence, offset, *([piece.astype(np.int32)] if with_ids else [])))
                    offset += size
                    held[taken] = (doc_id, start + size, ids, places, costs)
                    taken += start + size == len(ids)
                sequence += 1
                waiting -= length
            del held[:taken]
            return pd.DataFrame(pieces, columns=names)

        def chosen() -> list[int]:
            places, costs, base = [], [], 0
            for _, start, ids, own, own_costs in held:
                later = np.searchsorted(own, start, "right")
                places.append(own[later:] - start + base)
                costs.append(own_costs[later:])
                base += len(ids) - start
            cuts = best_cuts(np.concatenate(places).tolist(), np.concatenate(costs).tolist(), limit)
            return np.diff([0, *cuts]).tolist()

        for batch in batches:
            batch["text"] = [value or "" for value in batch["text"]]
            for _, part in batch.groupby(np.cumsum([len(value) for value in batch["text"]]) // _PORTION):
                for doc_id, (ids, ends) in zip(part["doc_id"], encoder.encode(list(part["text"])), strict=True):
                    held.append((doc_id, 0, ids, *possible_cuts(len(ids), ends)))
                    waiting += len(ids)
                    if waiting >= _STRETCH * limit:
                        yield cut(chosen())
        while waiting > limit:
            yield cut(chosen())
        if waiting:
            yield cut(_halves(waiting))

    return rows.mapInPandas(fill, schema)
