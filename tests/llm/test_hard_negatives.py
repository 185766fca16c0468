"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matwise.llm import hard_negatives


def mined_plainly(ids, labels, vectors, anchors):
    rows = set()
    for i in anchors:
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            window = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            rows |= {(int(ids[i]), int(ids[p]), r, int(ids[j]), int(scores[p]), int(scores[j])) for r, j in enumerate(window[:5], 1)}
    return rows


@pytest.mark.parametrize("size, components", [(60, 1 << 22), (300, 40 * 24), (2_000_000_000 // 24, 40 * 24)])
def test_mined_rows_equal_a_plain_search(spark, monkeypatch, size, components):
    """With ties, repeated vectors, one block and several, small scores and ones beyond 53 bits."""
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    rng = np.random.default_rng(size % 97)
    vectors = np.repeat(rng.integers(-size, size + 1, (150, 24)), 2, axis=0) // (size // 4 + 1) * (size // 4)
    vectors[:100] = vectors[0]  # a third of all rows is one vector
    ids, labels = rng.permutation(300), rng.integers(0, 3, 300)
    table = spark.createDataFrame([(int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, vectors)], "vec_id long, label int, vector array<long>")
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 9 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == mined_plainly(ids, labels, vectors, np.flatnonzero(ids % 9 == 0))


def test_thresholds_reach_the_same_pairs_as_all_products():
    rng = np.random.default_rng(3)
    data, queries = rng.integers(-90, 90, (500, 70)) // np.arange(1, 71), rng.integers(-90, 90, (20, 70)) // np.arange(1, 71)
    index = hard_negatives.BlockIndex(np.arange(500), np.zeros(500), data)
    products = queries @ data.T
    for least in (-10_000, 0, 3_000, 12_000, 10**9):
        q, rows, scores = index.above(queries, np.full(20, least))
        assert sorted(zip(q.tolist(), rows.tolist(), scores.tolist())) == [(a, b, products[a, b]) for a, b in np.argwhere(products >= least).tolist()]


def test_rows_that_take_no_part(spark):
    rows = [
        (0, 1, [2, 2]), (1, 1, [2, 1]), (2, 0, [1, 2]), (2, 0, [1, 2]), (3, None, [2, 2]), (4, 0, None), (5, 0, [2, None]),
        (6, 0, []), (None, 0, [2, 1]), (7, 0, [3]), (8, 1, [-1, -1]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("other"))
    assert [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 6, 6)]
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == 0
