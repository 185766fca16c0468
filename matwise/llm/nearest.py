"""Exact top-k search by inner product with two cover trees.

Queries and data are dealt into blocks, and every pair of blocks is searched in a
task of its own. Both blocks become cover trees: a node's children are centres
picked farthest-first, so they lie at least as far apart as the distance within
which they cover the node's vectors. A pair of nodes is left out when no
inner product between the two balls can reach the worst k-th score of the
queries in the group. The best of all blocks are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matwise.llm.storage import share, written

DATA_BLOCK = 16_384
QUERY_BLOCK = 4_096
LEAF = 256
CHILDREN = 8
#: Products below this are exact in double precision; longer vectors are multiplied as 64-bit integers.
_EXACT = 2.0**53
#: The score of a place that no candidate has taken.
_NONE = np.iinfo(np.int64).min + 1


@dataclass
class Node:
    """A ball of vectors: their row numbers, centre and covering radius; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over some rows; equal vectors end in one leaf."""
    own = vectors[rows]
    centre = own[0].astype(np.float64)
    distance = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(distance.max()))
    if len(rows) > LEAF and node.radius > 0:
        nearest = np.zeros(len(rows), np.int64)
        for child in range(1, CHILDREN):
            far = int(distance.argmax())
            if distance[far] == 0:
                break
            other = np.linalg.norm(own - own[far], axis=1)
            nearest[other < distance] = child
            distance = np.minimum(distance, other)
        node.children = [cover_tree(vectors, rows[nearest == c]) for c in np.unique(nearest)]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best rows with another id; equal scores go to smaller ids.

    Vectors hold whole numbers. Places beyond the last candidate have id -1 and the least score.
    """
    scores, ids = np.full((len(queries), k), _NONE), np.full((len(queries), k), -1, np.int64)
    reach = lambda q, x: q.centre @ x.centre + np.linalg.norm(q.centre) * x.radius + np.linalg.norm(x.centre) * q.radius + q.radius * x.radius
    stack = [(np.inf, cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data))))]
    while stack:
        most, q, x = stack.pop()
        worst = scores[q.rows, -1]
        if most + abs(most) * 1e-9 + 1e-6 < worst.min():
            continue
        if q.children and (not x.children or q.radius >= x.radius):
            pairs = [(c, x) for c in q.children]
        elif x.children:
            pairs = [(q, c) for c in x.children]
        else:
            found = (queries[q.rows] @ data[x.rows].T).astype(np.int64)
            found[query_ids[q.rows][:, None] == data_ids[x.rows]] = _NONE
            better = (found >= worst[:, None]) & (found > _NONE)
            some, near = np.flatnonzero(better.any(axis=1)), np.flatnonzero(better.any(axis=0))
            if len(some):
                rows = q.rows[some]
                all_scores = np.concatenate([scores[rows], found[np.ix_(some, near)]], axis=1)
                all_ids = np.concatenate([ids[rows], np.broadcast_to(data_ids[x.rows[near]], (len(rows), len(near)))], axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
            continue
        stack += sorted(((reach(a, b), a, b) for a, b in pairs), key=lambda p: p[0])  # the most promising is next
    ids[scores == _NONE] = -1
    return scores, ids


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k best rows for each query row.

    ``vectors`` has ``vec_id`` and ``vector`` (array of bigint). Rows where either is null
    take no part, an id that repeats counts once (its least vector), and only vectors of
    one length are compared. Scores must fit 62 bits.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
    rows = written(known.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("is_query", is_query), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    data_blocks, query_blocks = -(-n // DATA_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["d", "q", F.size("vector").alias("length"), "vec_id", "vector"]
    data = rows.withColumn("d", block(data_blocks)).withColumn("q", every(query_blocks)).select(*columns, F.lit(False).alias("asks"))
    queries = rows.where("is_query").withColumn("q", block(query_blocks)).withColumn("d", every(data_blocks)).select(*columns, F.lit(True).alias("asks"))
    best = share(vectors.sparkSession, k)

    def search_blocks(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        numbers = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if not asks.any() or asks.all():
            return schema.empty_table()
        longest = np.linalg.norm(numbers.astype(np.float64), axis=1).max() ** 2
        if longest >= 2.0**62:
            raise ValueError("vectors are too long for scores of 64 bits")
        if longest < _EXACT:
            numbers = numbers.astype(np.float64)
        scores, found = search(numbers[asks], ids[asks], numbers[~asks], ids[~asks], best.value)
        real = found >= 0 if ids.min() >= 0 else scores > _NONE
        return pa.table([np.repeat(ids[asks], real.sum(axis=1)), found[real], scores[real]], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    found = data.unionByName(queries).groupBy("d", "q", "length").applyInArrow(search_blocks, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
