"""Documents that share most of their phrases, found through the rarest phrases of each.

A document's set holds its different runs of a few words as 64-bit hashes. Two
documents are linked when enough of their joint phrases are common to both.

1. Documents with equal sets become one set.
2. The *leading* phrases of a set are its rarest: as many as may be missing from a linked set, and
   ``SHARED`` more. So linked sets share ``SHARED`` of them. Phrases common in a sample count as
   the least rare, so passages that many documents quote lead only where little else is there.
3. Two sets meet under the rarest phrase they share. The rarer phrases of each are missing from the other, so
   the phrase's place among the leading ones bounds the size of the sets it can link to: its *reach*.
4. Of the sets that a phrase leads, all are compared with the one of the greatest reach. In a group of near
   copies that is one with few changes of its own, so it connects most of what belongs together.
5. Sets that are not connected yet and lie within each other's reach are compared in pairs. Each first looks up
   which sizes occur under the phrase, and then meets only sets of the sizes it can be linked to.

Links of steps 4 and 5 connect whatever all links connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.functions.components import components
from matwise.llm.storage import share, written
from matwise.llm.words import filled, slices

#: One set in this many tells which phrases are common; the order it gives affects speed only.
SAMPLED = 16
#: Phrases found in this many sampled sets are common; at most ``COMMON`` of them are kept (8 MB).
OFTEN = 4
COMMON = 1 << 20
#: Leading phrases that linked sets have in common at least (fewer for sets of a few phrases).
SHARED = 4
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def phrases(text: bytes, size: int) -> np.ndarray:
    """The different runs of ``size`` words as sorted hashes; a shorter text is one run, none without words.

    A to Z count as lower case. Words are hashed with XXH64 and runs from the hashes of their words.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = np.full(max(len(words) - size + 1, 1), min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        runs = (runs ^ (runs >> np.uint64(29))) * _FACTORS[0] + hashed[i : i + len(runs)]
    return np.unique((runs ^ (runs >> np.uint64(32))) * _FACTORS[1])


def leading(phrases: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The rarest phrases of a set: as many as a linked set may lack, and ``SHARED`` more.

    Phrases that are not ``common`` come first, by hash, then the common ones by ``rank``.
    """
    least_common = -(-percent * len(phrases) // 100)
    count = len(phrases) - least_common + min(SHARED, least_common)
    if not len(common):
        return phrases[:count]
    at = np.minimum(np.searchsorted(common, phrases), len(common) - 1)
    return phrases[np.argsort(np.where(common[at] == phrases, rank[at], -1), kind="stable")[:count]]


def _common_phrases(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common phrases, sorted, and their ranks from rare to frequent."""
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    sets = phrase_sets(chosen.select("text").distinct(), size)
    counts = sets.select(F.explode("phrases").alias("phrase")).groupBy("phrase").agg(F.count("*").alias("n")).where(F.col("n") >= OFTEN)
    counts = written(counts, "common-phrases")
    least, kept = OFTEN, 0
    for n, phrases in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        kept += phrases
        if kept > COMMON:
            least = n + 1
            break
    found = counts.where(F.col("n") >= least).toArrow()
    common = found["phrase"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    rank = np.empty(len(common), np.int32)
    rank[np.lexsort((common, found["n"].to_numpy()))] = np.arange(len(common))
    return common[order], rank[order]


def phrase_sets(texts: DataFrame, size: int) -> DataFrame:
    """``set``, a hash of the whole set of phrases, and the ``phrases`` of each text that has a word."""
    wanted = share(texts.sparkSession, size)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(filled(batch["text"])):
                found = [f for text in part if len(f := phrases(text.as_buffer().to_pybytes(), wanted.value))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(map(_name, found), pa.int64()), _lists(found)], ["set", "phrases"])

    return texts.select("text").mapInArrow(sets, "set bigint, phrases array<bigint>")


def _name(phrases: np.ndarray) -> int | None:
    from xxhash import xxh64_intdigest

    return int(np.uint64(xxh64_intdigest(phrases.tobytes())).view(np.int64)) if len(phrases) else None


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.array(np.concatenate(arrays).view(np.int64)))


def leading_phrases(docs: DataFrame, size: int, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``set`` (null without a word), its number of phrases ``n`` and its ``leading`` ones."""
    wanted = share(docs.sparkSession, (size, common, percent))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, common, percent = wanted.value
        for batch in batches:
            at = 0
            for part in slices(filled(batch["text"])):
                found = [phrases(text.as_buffer().to_pybytes(), size) for text in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, len(part)), batch["text_hash"].slice(at, len(part)), pa.array(map(_name, found), pa.int64()),
                        pa.array(map(len, found), pa.int64()), _lists([leading(f, *common, percent) for f in found]),
                    ], ["doc_id", "text_hash", "set", "n", "leading"],
                )
                at += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        lead, f"doc_id {kind}, text_hash bigint, set bigint, n bigint, leading array<bigint>"
    )


def _needed(n: str, percent: int) -> Column:
    """How many leading phrases a set of ``n`` phrases shares with any set linked to it."""
    return F.least(F.lit(SHARED), F.ceil(percent * F.col(n) / 100))


def _reach(n: str, place: str, percent: int) -> Column:
    """Size of the largest set that a set of ``n`` can be linked to if the phrase at ``place`` is the first they share."""
    return F.floor((100 + percent) * (F.col(n) - F.col(place)) / percent) - F.col(n)


def _linked(a: str, b: str, percent: int) -> Column:
    """Whether the phrases common to two arrays are at least ``percent`` of all."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with a column of ``sets`` for each side, named after it."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _links(pairs: DataFrame, docs: DataFrame, table: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` of sets ``a``, ``b`` that are linked.

    Pairs with too few leading phrases in common are left out first. The phrases of
    the others are taken from their texts once more instead of being kept for all.
    """
    either = F.explode(F.array("a", "b")).alias("set")
    chosen = table.join(pairs.select(either).distinct(), "set", "left_semi").groupBy("set").agg(F.first(F.struct("text_hash", "n", "leading")).alias("first"))
    sets = written(chosen.select("set", F.struct("first.n", "first.leading").alias("lead"), "first.text_hash"), "met-sets")
    enough = F.size(F.array_intersect("lead_a.leading", "lead_b.leading")) >= F.least(_needed("lead_a.n", percent), _needed("lead_b.n", percent))
    close = written(_with_both(pairs, sets, "lead").where(enough).select("a", "b"), "close-pairs")

    hashes = sets.join(close.select(either).distinct(), "set", "left_semi").select("text_hash")
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(hashes, "text_hash", "left_semi").select("text").distinct()
    known = written(phrase_sets(texts, size).dropDuplicates(["set"]), "compared-sets")
    return written(_with_both(close, known, "phrases").where(_linked("phrases_a", "phrases_b", percent)).select("a", "b"), "links")


def _pairs_with_first(leads: DataFrame) -> DataFrame:
    """Each set with the set of the greatest reach under one of its phrases, where they can be linked."""
    firsts = leads.groupBy("phrase").agg(F.max(F.struct("reach", "n", "set")).alias("first"))
    near = leads.join(firsts, "phrase").where("set <> first.set AND n <= first.reach AND first.n <= reach")
    return near.select(F.col("set").alias("a"), F.col("first.set").alias("b")).distinct()


def _pairs_between_components(leads: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of sets within each other's reach under a phrase that ``links`` do not connect."""
    roots = components(links).select(F.col("node").alias("set"), "root")
    counts = roots.groupBy("root").agg((F.count("*") + 1).alias("sets"))
    rooted = leads.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")).join(counts, "root", "left")
    component = F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), "root").alias("component")
    placed = written(rooted.select("phrase", "set", "n", "reach", component), "placed")
    # Sets of smaller components look for those of larger ones, so under each phrase the largest component looks for nothing.
    divided = placed.groupBy("phrase").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("phrase", "most")
    sizes = placed.groupBy("phrase", F.col("n").alias("size")).agg(F.max("reach").alias("farthest"), F.max("component").alias("largest"))
    looking = placed.join(divided, "phrase").where("component <> most").select("phrase", F.col("set").alias("a"), "n", "reach", F.col("component").alias("own"))
    wanted = looking.join(sizes, "phrase").where("size <= reach AND n <= farthest AND own < largest").select("phrase", "size", "a", "n", "own")
    there = placed.select("phrase", F.col("n").alias("size"), F.col("set").alias("b"), F.col("reach").alias("reach_there"), "component")
    return wanted.join(there, ["phrase", "size"]).where("n <= reach_there AND own < component").select("a", "b").distinct()


def group_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach, its own included.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Two documents are linked when
    at least ``percent`` of their joint phrases of ``size`` words are common to both. Null texts and
    texts without a word are linked with nothing. Every row gives a row; one without a
    ``doc_id`` joins its group and never names it.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and at most at 100")
    table = written(leading_phrases(docs, size, _common_phrases(docs, size), percent), "leading-phrases")
    once = table.where("set IS NOT NULL").groupBy("set").agg(F.first(F.struct("n", "leading")).alias("first")).select("set", "first.*")
    placed = once.select("set", "n", F.posexplode("leading").alias("place", "phrase"))
    leads = placed.select("set", "n", "phrase", _reach("n", "place", percent).alias("reach")).where(100 * F.col("reach") >= percent * F.col("n"))
    # The smaller of two linked sets reaches a set at least as large as itself.
    several = leads.groupBy("phrase").agg(F.count("*").alias("led"), F.bool_or(F.col("reach") >= F.col("n")).alias("any")).where("led > 1 AND any").select("phrase")
    leads = written(leads.join(several, "phrase"), "shared-phrases")
    links = _links(written(_pairs_with_first(leads), "pairs"), docs, table, size, percent)
    links = links.unionByName(_links(written(_pairs_between_components(leads, links), "pairs"), docs, table, size, percent))
    roots = components(links).select(F.col("node").alias("set"), "root")
    documents = table.select("doc_id", "set", F.col("n").alias("n_shingles"))
    rooted = documents.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = rooted.join(named, "root", "left")
    return grouped.select("doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
