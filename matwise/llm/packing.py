"""Packing of pieces into as few fixed-size sequences as possible.

Pieces of one length are interchangeable, so the plan needs only how many pieces
each length has: at most ``capacity`` counts, whatever the size of the corpus.
The driver solves that small problem by bin completion, and every piece then
looks up its place by its length and its rank among pieces of that length.

Bin completion: the largest open length starts a sequence, and fillings of the
room beside it are enumerated from the least waste up. Fillings that another one
dominates are left out: of two with the same waste, the one made of larger pieces
keeps the small, flexible ones for later. The first descent is best fit. Branch
and bound then revisits choices, and leaves a branch once its waste exceeds what
a better plan than the best known could afford.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matwise.llm.storage import share

#: Choices that the search may revisit after the first full plan; more can only save further sequences.
REVISITS = 2000
#: Fillings tried for each sequence in the search.
WIDTH = 3
_RANK_GROUPS = 256


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences that each hold pieces of these lengths, in order."""

    times: int
    lengths: tuple[int, ...]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: total length, and pieces over half the capacity that can't share a sequence.

    For each limit k, pieces over capacity - k fill a sequence alone, and what
    pieces from k up need beyond the room left beside the others over half adds to it.
    """
    best = -(-sum(n * c for n, c in counts.items()) // capacity)
    for k in sorted({n for n in counts if n <= capacity // 2} | {0}):
        alone = sum(c for n, c in counts.items() if n > capacity - k)
        half = {n: c for n, c in counts.items() if capacity // 2 < n <= capacity - k}
        small = sum(n * c for n, c in counts.items() if k <= n <= capacity // 2)
        room = sum((capacity - n) * c for n, c in half.items())
        best = max(best, alone + sum(half.values()) + max(0, -(-(small - room) // capacity)))
    return best


def fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with open pieces: least waste first, then largest pieces."""
    lengths = [n for n in sorted(counts) if n <= room]
    if not lengths:
        yield ()
        return
    # reach[i]: the totals (as bits) that the i shortest lengths can form.
    mask, reach = (1 << (room + 1)) - 1, [1]
    for n in lengths:
        bits, left, step = reach[-1], min(counts[n], room // n), 1
        while left > 0:
            step = min(step, left)
            bits |= bits << (n * step)
            left, step = left - step, step * 2
        reach.append(bits & mask)
    totals = reach[-1]
    while totals:
        total = totals.bit_length() - 1
        totals ^= 1 << total
        chosen, rest, i = [], total, len(lengths)
        while rest:
            n = lengths[i - 1]
            take = min(counts[n], rest // n)
            while take and not reach[i - 1] >> (rest - take * n) & 1:
                take -= 1
            chosen += [n] * take
            rest, i = rest - take * n, i - 1
        yield tuple(chosen)


def plan(counts: dict[int, int], capacity: int, revisits: int = REVISITS) -> list[Pattern]:
    """Patterns that hold every counted piece, in as few sequences as the search finds.

    Lengths run from 1 to ``capacity``.
    """
    bound = least_sequences(counts, capacity)
    total = sum(n * c for n, c in counts.items())
    best: list[Pattern] | None = None
    fewest = 0
    open_counts, path, used, left = dict(counts), [], 0, revisits

    def choices() -> Iterator[Pattern]:
        largest = max(open_counts)
        open_counts[largest] -= 1
        beside = {n: c for n, c in open_counts.items() if c}
        open_counts[largest] += 1
        # Listed at once: waiting generators would each keep their tables of totals.
        options = [(largest, *filling) for filling in islice(fillings(beside, capacity - largest), WIDTH)]
        return iter([Pattern(min(open_counts[n] // o.count(n) for n in set(o)), o) for o in options])

    def change(pattern: Pattern, sign: int) -> None:
        for n in pattern.lengths:
            open_counts[n] = open_counts.get(n, 0) + sign * pattern.times
            if not open_counts[n]:
                del open_counts[n]

    stack = [choices()] if open_counts else []
    best = [] if not open_counts else None
    while stack:
        if len(path) == len(stack):
            last = path.pop()
            change(last, 1)
            used -= last.times
        pattern = next(stack[-1], None)
        if pattern is None or best is not None and left <= 0:
            stack.pop()
            continue
        left -= best is not None
        change(pattern, -1)
        path.append(pattern)
        used += pattern.times
        waste = used * capacity - (total - sum(n * c for n, c in open_counts.items()))
        if best is not None and waste > (fewest - 1) * capacity - total:
            continue
        if open_counts:
            stack.append(choices())
        elif best is None or used < fewest:
            best, fewest = list(path), used
            if fewest <= bound:
                break
    return best or []


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read three times, so pass a written table. Its other columns
    stay; columns already called ``sequence_id`` or ``offset`` are replaced.
    Repeated rows are pieces of their own. No pieces, no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    own = pieces.columns
    # Ranks among equal lengths: counted per group first, so a length that most pieces share is ranked by many tasks.
    grouped = pieces.select(F.struct("*").alias("piece"), F.col(length).alias("n")).withColumn(
        "g", F.pmod(F.xxhash64("piece"), F.lit(_RANK_GROUPS)).cast("int")
    )
    sizes = grouped.groupBy("n", "g").count()
    counts = {r["n"]: r["c"] for r in sizes.groupBy("n").agg(F.sum("count").alias("c")).collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    # Slots: pieces of length n with ranks from r on go to sequences from s on, at offset o.
    slots, taken, first = [], dict.fromkeys(counts, 0), 0
    for pattern in plan(counts, capacity):
        at = 0
        for n in pattern.lengths:
            slots.append((n, taken[n], first, at))
            taken[n] += pattern.times
            at += n
        first += pattern.times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shared = share(pieces.sparkSession, table)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        t, shift = shared.value, 1 << 48
        n, rank = lengths.to_numpy().astype(np.int64), ranks.to_numpy().astype(np.int64)
        slot = np.searchsorted(t[:, 0] * shift + t[:, 1], n * shift + rank, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(t[slot, 2] + rank - t[slot, 1]), pa.array(t[slot, 3])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("n").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("n", "g", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("n", "g").orderBy(F.xxhash64("piece", F.lit(1)))
    ranked = grouped.withColumn("r", F.row_number().over(within) - 1).join(starts, ["n", "g"])
    placed = ranked.select("piece.*", place(F.col("n").cast("long"), F.col("r") + F.col("start")).alias("_place"))
    return placed.select(*own, F.col("_place.sequence_id"), F.col("_place.offset"))
