"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of its bytes' symbols. A priority queue
holds every adjacent pair that has a merge, lowest rank first; a merge joins two
neighbours and queues the pairs that the new symbol forms. Entries whose
symbols have changed since are stale and skipped. The work for a word of n bytes
is O(n log n), however long the word. Decoding concatenates the vocabulary's
byte strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.llm.storage import share
from matwise.llm.words import WordwiseEncoder, filled, slices


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary, from its JSON definition."""

    def __init__(self, definition: str):
        import regex

        told = json.loads(definition)
        model, added = told["model"], {t["content"]: t["id"] for t in told.get("added_tokens", [])}
        letters, vocab = byte_letters(), model["vocab"]
        self.strings = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in vocab.items():
            self.strings[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.strings[i] = token.encode()
        self._of_byte = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self._size = len(self.strings)
        self._rank: dict[int, int] = {}
        self._made: list[int] = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._rank.setdefault(vocab[left] * self._size + vocab[right], len(self._made))
            self._made.append(vocab[left + right])
        self._first = [self._rank.get(a * self._size + b, -1) for a in self._of_byte for b in self._of_byte]
        self._pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        )
        self._added = added
        self._cuts_words = any(t.strip().isalpha() for t in added)
        self._cut_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.texts = WordwiseEncoder(lambda words: [array("I", self.encode(w)).tobytes() for w in words])

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word's bytes after all merges."""
        rank, size, made, first = self._rank.get, self._size, self._made, self._first
        symbols = [self._of_byte[b] for b in word]
        n = len(symbols)
        # The rank of the pair that starts at each place now; -1 where no merge joins it.
        ranks = [first[a << 8 | b] for a, b in zip(word, word[1:])]
        bits = n.bit_length()  # entries are a rank, then a place in this many bits
        queue = [r << bits | i for i, r in enumerate(ranks) if r >= 0]
        if not queue:
            return symbols
        ranks.append(-1)
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        low = (1 << bits) - 1
        while queue:
            entry = heappop(queue)
            r, i = entry >> bits, entry & low
            if ranks[i] != r:
                continue  # stale: a neighbour was merged since
            j = after[i]
            symbols[i] = joined = made[r]
            symbols[j] = ranks[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                ranks[i] = r = rank(joined * size + symbols[k], -1)
                if r >= 0:
                    heappush(queue, r << bits | i)
            else:
                ranks[i] = -1
            h = before[i]
            if h >= 0:
                ranks[h] = r = rank(symbols[h] * size + joined, -1)
                if r >= 0:
                    heappush(queue, r << bits | h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the vocabulary's added tokens keep their own ids."""
        if not self._cuts_words and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.merge(text.encode())  # one word
        ids: list[int] = []
        for part in self._cut_added.split(text) if self._cut_added else [text]:
            if part in self._added:
                ids.append(self._added[part])
            else:
                for piece in self._pieces.findall(part):
                    ids += self.merge(piece.encode())
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec of a definition, built once per worker process."""
    return BytePairCodec(definition)


def encode(df: DataFrame, text: Column, definition: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give an empty array.

    Repeated rows, very long texts and texts without spaces need no special
    care; other columns of ``df`` are untouched.
    """
    shared = share(df.sparkSession, definition)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)
        for batch in batches:
            for texts in slices(filled(batch)):
                flat, bounds = own.texts.encode(texts)
                yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))

    return ids(text)


def encode_and_decode(df: DataFrame, text: Column, definition: str) -> Column:
    """``ids`` of a text column and the text ``decoded`` from them, as ``encode`` and ``decode`` give them.

    One Python worker a task does both; two functions in a row would hold two workers.
    """
    shared = share(df.sparkSession, definition)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)
        for batch in batches:
            for texts in slices(filled(batch)):
                flat, bounds = own.texts.encode(texts)
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))
                decoded = pa.array([own.decode(flat[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text)


def decode(df: DataFrame, ids: Column, definition: str) -> Column:
    """The text of an id array column; a null array gives null."""
    shared = share(df.sparkSession, definition)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)
        for batch in batches:
            yield pa.array((None if x is None else own.decode(x.values.to_pylist()) for x in map(_list, batch)), pa.string())

    return text(ids)


def _list(scalar: pa.ListScalar) -> pa.ListScalar | None:
    return scalar if scalar.is_valid else None
