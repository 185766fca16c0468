"""A feed where one article holds a third of all rows: results equal a brute-force computation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from builders import article_row, inputs, sale
from matwise.plans.pipeline import DeclarationPipeline


def test_hot_article_report_b_equals_brute_force(spark):
    rng = random.Random(3)
    n_articles = 40
    texts = ["100% katoen", "80% katoen, 20% elastan", "60% polyester/40% viscose", "wol", "onbekend"]
    arts = [article_row(i, grams=rng.randint(1, 900)) for i in range(1, n_articles + 1)]
    props = [(i, "Y02", "Materiaal", texts[i % len(texts)]) for i in range(1, n_articles + 1)]
    # Made-up feed: article 1 gets a third of the rows; the rest are spread over other articles.
    rows = []
    for k in range(3000):
        article = 1 if k % 3 == 0 else rng.randint(2, n_articles)
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 364))
        rows.append(sale(article, rng.choice(["NL", "BE"]), rng.randint(-2, 9), day))
    p = DeclarationPipeline(inputs(spark, arts, props, rows))
    got = {(r["article_id"], r["country_code"], r["Material"]): r["Total_Weight"] for r in p.report_b.collect()}

    components = {
        "100% katoen": [("katoen", 100)],
        "80% katoen, 20% elastan": [("katoen", 80), ("elastaan", 20)],
        "60% polyester/40% viscose": [("polyester", 60), ("viscose", 40)],
        "wol": [("wol", 100)],
        "onbekend": [],
    }
    qty = defaultdict(int)
    for r in rows:
        qty[(r[0], r[1])] += r[4]
    grams = {a[0]: a[-1] for a in arts}
    expected = defaultdict(int)
    for (article, country), q in qty.items():
        for material, pct in components[texts[article % len(texts)]]:
            expected[(article, country, material)] += pct * grams[article] * q
    want = {
        k: float((Decimal(v) / 100000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for k, v in expected.items()
    }
    assert got == want
    hot_share = sum(1 for r in rows if r[0] == 1) / len(rows)
    assert hot_share > 0.33


def test_skewed_feed_is_partition_independent(spark):
    rows = [sale(1, "NL", 1, dt.date(2025, 3, 1)) for _ in range(2000)] + [sale(2, "BE", 2) for _ in range(10)]
    arts = [article_row(1), article_row(2)]
    props = [(1, "Y02", "Materiaal", "100% katoen"), (2, "Y02", "Materiaal", "wol")]
    base = inputs(spark, arts, props, rows)
    a = sorted(DeclarationPipeline(base).report_b.collect())
    spread = inputs(spark, arts, props, rows)
    object.__setattr__(spread, "daily_sales", spread.daily_sales.repartition(7))
    b = sorted(DeclarationPipeline(spread).report_b.collect())
    assert a == b and len(a) == 2
