"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats itself: words ``period`` apart are equal,
no smaller period will do, it holds at least four periods and six words, and no
neighbouring word continues it. Re-Pair compresses the word numbers of a text
into rules of two symbols each. Every run crosses the boundary between the two
halves of exactly one smallest symbol that holds it whole. So runs are searched
once at each rule's boundary, moved to every place the rule is used, and
pieces that a larger symbol continues give way to the longer run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matwise.llm.storage import share
from matwise.llm.words import filled, slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

#: start, end, period
Run = tuple[int, int, int]


def grammar(ids: list[int]) -> tuple[list[tuple[tuple[int, int], tuple[int, int, int]]], list[tuple[int, int]]]:
    """Re-Pair: replace the most frequent pair of neighbours by a new symbol until none repeats.

    Returns the rules and the symbols left at the end. A rule is its pair and three places in
    the text: where the pair first stood, where its second half began and where it ended.
    The symbols left come with their places.
    """
    n = len(ids)
    symbol, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n))
    places: dict[tuple[int, int], set[int]] = {}
    for i in range(n - 1):
        places.setdefault((symbol[i], symbol[i + 1]), set()).add(i)
    queue = [(-len(p), pair) for pair, p in places.items() if len(p) > 1]
    heapify(queue)
    rules, new = [], max(ids, default=0) + 1
    while queue:
        count, pair = heappop(queue)
        found = places.get(pair, ())
        if len(found) != -count:  # the pair has lost places since it was queued
            if 1 < len(found) < -count:
                heappush(queue, (-len(found), pair))
            continue
        del places[pair]
        grown, first = set(), None
        for i in sorted(found):
            j = after[i]
            if j >= n or (symbol[i], symbol[j]) != pair:
                continue  # an equal pair just before took this one's first word
            p, k = before[i], after[j]
            if p >= 0:
                places.get((symbol[p], pair[0]), set()).discard(p)
                grown.add((symbol[p], new))
                places.setdefault((symbol[p], new), set()).add(p)
            if k < n:
                places.get((pair[1], symbol[k]), set()).discard(j)
                grown.add((new, symbol[k]))
                places.setdefault((new, symbol[k]), set()).add(i)
            if first is None:
                first = (i, j, k)
            symbol[i], symbol[j], after[i], before[k] = new, -1, k, i
        rules.append((pair, first))
        for pair in grown:
            if len(places.get(pair, ())) > 1:
                heappush(queue, (-len(places[pair]), pair))
        new += 1
    top, i = [], 0
    while i < n:
        top.append((symbol[i], i))
        i = after[i]
    return rules, top


class _Boundaries:
    """Runs of one text across given places."""

    def __init__(self, ids: list[int]):
        self.ids, self.bytes = ids, np.array(ids, "<u4").tobytes()
        self.places: dict[int, list[int]] = {}
        for i, w in enumerate(ids):
            self.places.setdefault(w, []).append(i)

    def _equal(self, i: int, j: int, most: int) -> int:
        """How many words from ``i`` on equal those from ``j`` on, up to ``most``."""
        done, step = 0, 1
        while done < most:
            step = min(step, most - done)
            a, b = 4 * (i + done), 4 * (j + done)
            if self.bytes[a : a + 4 * step] == self.bytes[b : b + 4 * step]:
                done, step = done + step, 2 * step
            elif step == 1:
                break
            else:
                step //= 2
                most = min(most, done + 2 * step + 1)
        return done

    def _equal_before(self, i: int, j: int, most: int) -> int:
        """How many words before ``i`` equal those before ``j``, up to ``most``."""
        done, step = 0, 1
        while done < most:
            step = min(step, most - done)
            a, b = 4 * (i - done), 4 * (j - done)
            if self.bytes[a - 4 * step : a] == self.bytes[b - 4 * step : b]:
                done, step = done + step, 2 * step
            elif step == 1:
                break
            else:
                step //= 2
                most = min(most, done + 2 * step + 1)
        return done

    def crossing(self, low: int, middle: int, high: int) -> list[Run]:
        """Runs within ``low``..``high`` that hold the words on both sides of ``middle``, cut off at the ends.

        A run of four periods q that crosses has equal words q apart at the boundary, on
        one side or the other, so only such distances are tried.
        """
        most = (high - low) // LEAST_PERIODS
        same = self.places[self.ids[middle]]
        near = same[bisect_left(same, max(low, middle - most)) : bisect_right(same, min(high - 1, middle + most))]
        runs: list[Run] = []
        for period, at in sorted((abs(p - middle), min(p, middle)) for p in near if p != middle):
            # Inside a run of a smaller period, its multiples give the same run again.
            if any(period % q == 0 and s <= at and at + period < e for s, e, q in runs):
                continue
            start = at - self._equal_before(at, at + period, at - low)
            end = at + period + self._equal(at, at + period, high - at - period)
            if start < middle < end and end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and (start, end, period) not in runs:
                runs.append((start, end, period))
        return runs


def _joined(left: list[Run], right: list[Run], across: list[Run]) -> list[Run]:
    """All runs of two halves, without the pieces that a run across the boundary continues."""
    whole = lambda r: not any(q == r[2] and s <= r[0] and r[1] <= e for s, e, q in across)
    return [r for r in left if whole(r)] + across + [r for r in right if whole(r)]


def runs_of(ids: list[int]) -> list[Run]:
    """All runs of a sequence of word numbers, by start and then period."""
    if not ids:
        return []
    rules, top = grammar(ids)
    text, first_rule = _Boundaries(ids), max(ids) + 1
    moved = lambda runs, by: [(s + by, e + by, q) for s, e, q in runs]
    known: list[list[Run]] = []  # by rule, counted from the start of its words
    of = lambda symbol: known[symbol - first_rule] if symbol >= first_rule else []
    for (a, b), (low, middle, high) in rules:
        known.append(_joined(of(a), moved(of(b), middle - low), moved(text.crossing(low, middle, high), -low)))
    parts = [(i, moved(of(symbol), i)) for symbol, i in top]
    while len(parts) > 1:  # the symbols left over are joined two by two
        ends = [i for i, _ in parts[2::2]] + [len(ids)]
        pairs = zip(parts[::2], parts[1::2], ends)
        odd = parts[-1:] if len(parts) % 2 else []
        parts = [(i, _joined(a, b, text.crossing(i, j, end))) for (i, a), (j, b), end in pairs] + odd
    return sorted(parts[0][1], key=lambda r: (r[0], r[2]))


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text's words.

    Any three words in a row inside a run occur three times in it. Where no such
    triple lies, no run can be, so only the stretches covered by them are compressed.
    """
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    triples = ids[:-2] * _MIX[0] + ids[1:-1] * _MIX[1] + ids[2:] * _MIX[2]
    ordered = np.sort(triples)
    often = ordered[2:][ordered[2:] == ordered[:-2]]
    if not len(often):
        return []
    starts = np.flatnonzero(np.isin(triples, often))
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[starts + i] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    kept, offsets, at = [], [], 0
    for n, (a, b) in enumerate(edges.reshape(-1, 2).tolist()):
        if b - a >= LEAST_WORDS:
            offsets.append((at, a - at))
            kept += [*ids[a:b].tolist(), len(numbers) + n]  # a number of its own ends each stretch
            at = len(kept)
    begins = [at for at, _ in offsets]
    runs = []
    for start, end, period in runs_of([int(i) for i in kept]):
        by = offsets[bisect_right(begins, start) - 1][1]
        runs.append((start + by, end + by, period))
    return runs


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that only repeat: of each run, its first period stays unless another run drops it."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        change[start + period] += 1
        change[end] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period, by start and period) and ``collapsed``, the text without repeats.

    Words are separated by ASCII white space and numbered from 0; ``collapsed`` joins the kept
    ones by a space. Null and empty texts have no runs and an empty ``collapsed``. Every
    row gives a row, whether its ``doc_id`` repeats or is null; other columns are left out.
    """
    share(docs.sparkSession, None)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(filled(batch["text"])):
                runs, collapsed = [], []
                for text in part:
                    words = text.as_buffer().to_pybytes().split()
                    found = find_runs(words)
                    runs.append([{"start": s, "length": e - s, "period": q} for s, e, q in found])
                    collapsed.append(b" ".join(collapse(words, found)))
                columns = [batch["doc_id"].slice(at, len(part)), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])
                at += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
