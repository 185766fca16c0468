"""Approximate views within their stated errors of exact results."""

import collections

from pyspark.sql import functions as F

from conftest import data_dir
from matwise.plans import jobs


def test_distinct_articles_are_close(spark):
    root = data_dir("sf0.01")
    exact = dict(jobs.explode_components(spark, root).groupBy("Material").agg(F.countDistinct("article_id")).collect())
    got = dict(jobs.approx_distinct_articles_per_material(spark, root).collect())
    assert set(got) == set(exact)
    assert all(abs(got[m] - n) <= max(1, 0.05 * n) for m, n in exact.items())


def test_weight_quantiles_are_exact_on_small_groups(spark):
    root = data_dir("odd")
    weights = collections.defaultdict(list)
    for category, grams in jobs.read_table(spark, root, "articles").select("mcc_3_name", "article_gross_weight_num").collect():
        if grams is not None and grams > 0:
            weights[category].append(grams)
    rows = jobs.approx_weight_quantiles(spark, root).collect()
    assert {r.mcc_3_name: r.n for r in rows} == {c: len(w) for c, w in weights.items()}
    for r in rows:
        own = sorted(weights[r.mcc_3_name])
        for share, value in ((0.5, r.p50), (0.99, r.p99)):
            assert sum(w < value for w in own) <= share * len(own) + 1 and sum(w <= value for w in own) >= share * len(own) - 1
