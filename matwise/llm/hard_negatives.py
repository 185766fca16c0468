"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Both steps, finding an anchor's best rows of its own label and then the best rows of other
labels in a window below each positive, are threshold joins by inner product. The
data lies in blocks, each with an index by dimensions, strongest first. For
a threshold, the index leaves out the trailing dimensions of every vector whose remaining
norms could not reach it by themselves. Partial scores are summed over the indexed
dimensions, pairs that the remaining norms cannot lift to the threshold go, and the
survivors are completed. Thresholds start high and fall until every window is full.

Anchors first search the block they lie in. What they find there raises the thresholds
for all other blocks, where few rows then pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matwise.llm.storage import share, written

#: Components of one data block, about 32 MB.
BLOCK_COMPONENTS = 1 << 22
#: Anchors searched together.
ANCHORS = 32
DIMENSIONS = 16
_LEAST, _MOST = -(2**63) + 1, 2**63 - 1
_WINDOW = "array<struct<window:int,low:bigint,high:bigint>>"


class BlockIndex:
    """Whole-number vectors by groups of dimensions, with the norms of what follows each group."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        reach = float((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) ** 0.5
        self.longest = reach
        self.order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        self.cuts = [*range(0, vectors.shape[1], DIMENSIONS), vectors.shape[1]]
        self.rest = self._rest(self.vectors)

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        """For each group of dimensions, every vector's norm from there on; zero after the last."""
        squares = vectors.astype(np.float64) ** 2
        return np.stack([np.sqrt(squares[:, c:].sum(axis=1)) for c in self.cuts])

    def above(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, row numbers and scores of all pairs that reach their query's threshold."""
        queries = queries[:, self.order]
        rest = self._rest(queries)
        if max(self.longest, 1) * max(rest[0].max(initial=0), 1) >= 2.0**62:
            raise ValueError("vectors are too long for scores of 64 bits")
        exact = np.float64 if self.longest * rest[0].max(initial=0) < 2.0**52 else np.int64
        needed = least.astype(np.float64)
        rows = np.arange(len(self.vectors))
        scores = np.zeros((len(queries), len(rows)), exact)
        done = np.zeros(len(rows), np.int64)  # groups of dimensions summed so far
        for group, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            alone = rest[done].T * self.rest[done, rows] * (1 + 1e-9) + 1e-6
            open_pairs = scores + np.abs(scores) * 1e-9 + alone >= needed[:, None]
            alive = open_pairs.any(axis=0)
            rows, scores, done = rows[alive], scores[:, alive], done[alive]
            listed = (alone[:, alive] >= needed[:, None]).any(axis=0) & (done == group)
            if not listed.any():
                break
            scores[:, listed] += queries[:, a:b].astype(exact) @ self.vectors[rows[listed], a:b].T.astype(exact)
            done[listed] = group + 1
        for group in np.unique(done).tolist():  # complete the dimensions that the index left out
            some, a = done == group, self.cuts[group]
            scores[:, some] += queries[:, a:].astype(exact) @ self.vectors[rows[some], a:].T.astype(exact)
        asked, found = np.nonzero(scores >= least[:, None])
        return asked, rows[found], scores[asked, found].astype(np.int64)

    def fill(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, same: bool, windows: list[list[dict]], k: int) -> list[tuple]:
        """The ``k`` best rows in each window of each query, as (query number, window, id, score).

        Rows compared have the query's label, or another one. Equal scores go to smaller ids.
        """
        best: list[tuple] = []
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * self.longest
        lowest = np.array([max(min(w["low"] for w in ws), -int(n) - 2) for ws, n in zip(windows, norms)], np.int64)
        highest = np.array([min(max(w["high"] for w in ws), int(n) + 2) for ws, n in zip(windows, norms)], np.int64)
        step = np.maximum((highest - lowest) // 8, 1)
        least, waiting = np.maximum(highest - 2 * step, lowest), np.arange(len(queries))
        while len(waiting):
            asked, rows, scores = self.above(queries[waiting], least[waiting])
            fits = ((self.labels[rows] == labels[waiting][asked]) == same) & (self.ids[rows] != ids[waiting][asked])
            asked, found, scores = asked[fits], self.ids[rows[fits]], scores[fits]
            order = np.lexsort((found, -scores, asked))
            found, scores = found[order], scores[order]
            bounds, still = np.searchsorted(asked[order], np.arange(len(waiting) + 1)), []
            for n, q in enumerate(waiting.tolist()):
                falling = -scores[bounds[n] : bounds[n + 1]]
                own = []
                for w in windows[q]:
                    a, b = np.searchsorted(falling, -w["high"]), np.searchsorted(falling, -w["low"], side="right")
                    own.append((w, bounds[n] + a, bounds[n] + min(b, a + k)))
                if least[q] > lowest[q] and any(b - a < k and w["low"] < least[q] for w, a, b in own):
                    still.append(q)
                    continue
                best += [(q, w["window"], found[i], scores[i]) for w, a, b in own for i in range(a, b)]
            waiting = np.array(still, np.int64)
            step[waiting] *= 2
            least[waiting] = np.maximum(least[waiting] - step[waiting], lowest[waiting])
        return best


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], pa.RecordBatch]]:
    """Each batch of anchors with the data rows of its block, which come before them."""
    block, data = None, []
    for batch in batches:
        keys = np.stack([batch["length"].to_numpy(), batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if block != tuple(keys[a, :2]):
                block, data = tuple(keys[a, :2]), []
            if keys[a, 2]:
                yield data, batch.slice(a, b - a)
            else:
                data.append(batch.slice(a, b - a))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _search(data: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``vec_id``, ``score``: the best of each block for the anchors sent there."""
    columns = ["length", "block", "asks", "vec_id", "label", "vector", "windows"]
    rows = data.withColumn("asks", F.lit(False)).withColumn("windows", F.lit(None).cast(_WINDOW)).select(columns)
    asked = anchors.withColumn("asks", F.lit(True)).select(columns)
    wanted = share(data.sparkSession, (same, k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = None, None
        for stored, asking in _blocks(batches):
            if not stored:
                continue
            if known is not stored:
                known = stored
                index = BlockIndex(*(np.concatenate([b[c].to_numpy() for b in stored]) for c in ("vec_id", "label")), np.concatenate([_matrix(b["vector"]) for b in stored]))
            for at in range(0, len(asking), ANCHORS):
                part = asking.slice(at, ANCHORS)
                ids = part["vec_id"].to_numpy()
                best = index.fill(ids, part["label"].to_numpy(), _matrix(part["vector"]), wanted.value[0], part["windows"].to_pylist(), wanted.value[1])
                q, w, i, s = (np.array(c, np.int64) for c in (zip(*best) if best else [[]] * 4))
                yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(w.astype(np.int32)), pa.array(i), pa.array(s)], ["anchor_id", "window", "vec_id", "score"])

    ordered = rows.unionByName(asked).repartition("length", "block").sortWithinPartitions("length", "block", "asks")
    return ordered.mapInArrow(search, "anchor_id bigint, window int, vec_id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _fill_windows(data: DataFrame, anchors: DataFrame, blocks: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor over all blocks, with their ``rank``."""
    if blocks == 1:
        return _best(_search(data, anchors, same, k), k)
    near = written(_search(data, anchors, same, k), "nearest")
    full = near.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    raised = full.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
    raise_low = lambda w: F.struct(w["window"].alias("window"), F.greatest(w["low"], F.try_element_at("least", w["window"])).alias("low"), w["high"].alias("high"))
    others = F.filter(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b != F.col("own"))
    far = (
        anchors.join(raised, "vec_id", "left").withColumn("windows", F.transform("windows", raise_low))
        .withColumnRenamed("block", "own").withColumn("block", F.explode(others)).drop("own", "least")
    )
    return _best(near.unionByName(_search(data, far, same, k)), k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within the window below it.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (array of bigint). A negative has another label and
    scores at most as high as the positive and at least ``least_percent`` of it. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``;
    positives without a negative give no row. Rows with a null in any of the three columns, a null component
    or no component take no part, an id that repeats counts once (its least label and vector), and only
    vectors of one length are compared. Scores must fit 62 bits.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    once = rows.where(F.coalesce(known, F.lit(False))).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    table = written(once.select("vec_id", F.col("row.label").cast("bigint").alias("label"), "row.vector"), "vectors")
    components = table.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = -(-components // BLOCK_COMPONENTS) or 1
    data = table.withColumn("length", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = data.where(is_anchor)

    everything = F.array(F.struct(F.lit(0).alias("window"), F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high"))).cast(_WINDOW)
    best = _fill_windows(data, anchors.withColumn("windows", everything), blocks, True, positives)
    chosen = written(best.select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    part = F.lit(least_percent).cast("decimal(3,0)") * F.col("positive_score").cast("decimal(20,0)") / 100
    below = chosen.where("positive_score >= 0").select(
        F.col("anchor_id").alias("vec_id"), F.struct(F.col("window").cast("int").alias("window"), F.ceil(part).cast("bigint").alias("low"), F.col("positive_score").alias("high")).alias("w")
    )
    windows = below.groupBy("vec_id").agg(F.collect_list("w").cast(_WINDOW).alias("windows"))
    found = _fill_windows(data, anchors.join(windows, "vec_id"), blocks, False, negatives)
    return found.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
