"""Near-copies by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most d bits agree in at least
8 - d byte positions. An inverted index on positional bytes finds such pairs: it
lists fingerprints under combinations of positions with their bytes, chosen so
that any 8 - d positions include a listed combination. Fingerprints that share a
list have their equal positional bytes tallied; pairs with fewer than 8 - d go,
and the rest have their differing bits counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.functions.components import components
from matwise.llm.storage import share, written
from matwise.llm.words import filled

#: Longer lists are compared in blocks of about this many fingerprints, each pair of blocks by itself.
BLOCK = 2048
#: Lists up to this length yield each linked pair, longer ones a spanning forest of the links.
_SHORT = 16
_HASHES_AT_ONCE = 1 << 15


def simhash(text: str, shingle: int) -> int:
    """The 64-bit fingerprint of a text: the majority of its shingles' hash bits.

    Shingles are runs of ``shingle`` words, A-Z in lower case, joined by a space; a
    text with fewer words is one shingle, one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = list(zip(starts.tolist(), ends[shingle - 1 :].tolist())) or [(0, len(joined))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans[at : at + _HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(df: DataFrame, text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed 64-bit number; null counts as empty."""
    size = share(df.sparkSession, shingle)

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([simhash(t.as_py(), size.value) for t in filled(batch)], np.uint64).view(np.int64))

    return fingerprints(text)


def listed_positions(matches: int) -> list[tuple[int, ...]]:
    """Combinations of the 8 byte positions, one of which lies in any ``matches`` positions.

    For four matches and more, 20 triples do: with the positions in three groups,
    those inside a group and those with two in a group and one in the next. Fewer
    matches take every combination of that many positions.
    """
    if matches < 4:
        return list(combinations(range(8), matches))
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    inside = lambda t: len({group[p] for p in t}) == 1
    next_to = lambda t: any(sum(group[p] == g for p in t) == 2 and any(group[p] == (g + 1) % 3 for p in t) for g in range(3))
    return [t for t in combinations(range(8), 3) if inside(t) or next_to(t)]


def linked(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in few enough bits."""
    differ = a ^ b
    found = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - most_bits
    found[found] = np.bitwise_count(differ[found]) <= most_bits
    return found


def _forest(prints: np.ndarray, most_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect whatever all links among ``prints`` connect."""
    left, right, open_prints = [], [], prints
    while len(open_prints):
        queue, open_prints = [open_prints[0]], open_prints[1:]
        while queue and len(open_prints):
            at = queue.pop()
            near = linked(np.full(len(open_prints), at), open_prints, most_bits)
            new, open_prints = open_prints[near], open_prints[~near]
            left.append(np.full(len(new), at))
            right.append(new)
            queue.extend(new)
    return left, right


def links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fingerprint``, each once) within ``most_bits``."""
    if not 0 <= most_bits < 8:
        raise ValueError("fingerprints that differ in 8 bits or more need not share a byte")
    byte = lambda p: F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
    keys = [
        sum((F.shiftleft(byte(p), 8 * i) for i, p in enumerate(t)), F.lit(n << 32).cast("long"))
        for n, t in enumerate(listed_positions(8 - most_bits))
    ]
    entries = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    lists = entries.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(o, F.col("own")) * F.col("blocks") + F.greatest(o, F.col("own")))
    dealt = (
        entries.join(lists, "key").withColumn("blocks", blocks).withColumn("own", own)
        .select("key", F.explode(pairs).alias("pair"), "fingerprint")
    )
    bits = share(prints.sparkSession, most_bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = [np.empty((3, 0), np.int64)]
        for batch in _and_none(batches):
            if batch is not None:
                kept.append(np.stack([batch[c].to_numpy().astype(np.int64) for c in ("key", "pair", "fingerprint")]))
            rows = np.concatenate(kept, axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            whole = rows.shape[1] if batch is None else int(new[-1]) if len(new) else 0
            kept = [rows[:, whole:]]
            a, b = _links_of_lists(rows[2, :whole].view(np.uint64), np.concatenate([[0], new[new < whole], [whole]]), bits.value)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    ordered = dealt.repartition("key", "pair").sortWithinPartitions("key", "pair")
    return ordered.mapInArrow(search, "a bigint, b bigint").distinct()


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links_of_lists(prints: np.ndarray, bounds: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each run of ``prints`` between two bounds."""
    sizes = np.diff(bounds)
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    end = np.repeat(np.where(sizes <= _SHORT, bounds[1:], 0), sizes)
    at = np.arange(len(prints))
    for step in range(1, _SHORT):
        at = at[at + step < end[at]]
        near = linked(prints[at], prints[at + step], most_bits)
        left.append(prints[at[near]])
        right.append(prints[at[near] + step])
    for i in np.flatnonzero(sizes > _SHORT):
        a, b = _forest(prints[bounds[i] : bounds[i + 1]], most_bits)
        left += a
        right += b
    return np.concatenate(left), np.concatenate(right)


def group_copies(prints: DataFrame, most_bits: int) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` that a document's links reach, its own included.

    ``prints`` has ``doc_id`` and ``fingerprint`` and is read several times, so pass a
    written table. Copies share a fingerprint and are searched once. Rows
    without a ``doc_id`` join their group and never name it.
    """
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = components(links(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.drop("component_id").join(groups, "fingerprint")
