"""Tables replaced part by part, and the jobs that keep them current."""

import collections
import datetime as dt
from dataclasses import replace

from builders import article_row, inputs, sale
from matwise.operators import reconcile
from matwise.plans import refresh
from matwise.plans.pipeline import DeclarationPipeline
from matwise.sources.parts import PartTable

rows_of = lambda df: collections.Counter(map(tuple, df.collect()))


def test_parts_are_replaced_whole_and_only_when_listed(spark, tmp_path):
    make = lambda rows: spark.createDataFrame(rows, "k int, v string")
    table = PartTable(spark, f"{tmp_path}/t", make([]).schema, ["k"])
    table.create(make([(1, "a"), (1, "a"), (2, "b"), (None, "n")]))
    table.replace(make([(2, ""), (None, "")]).select("k"), make([(None, "m"), (None, "m")]))
    want = collections.Counter({(1, "a"): 2, (None, "m"): 2})
    assert rows_of(table.read()) == want
    make([(1, "z")]).write.parquet(f"{tmp_path}/t/rows/version=2")  # a run that stopped before it listed its parts
    assert rows_of(table.read()) == want
    for _ in range(2):
        table.replace(make([(1, "")]).select("k"), make([(1, "c")]))
        assert rows_of(table.read()) == collections.Counter({(1, "c"): 1, (None, "m"): 2})


def test_reconciliation_finds_and_repairs_slices(spark, tmp_path):
    """A load of as many rows with another quantity, a missing one, a repeated one, and one in another order."""
    day = dt.date(2025, 3, 1)
    feed = [sale(i, "NL", i, day) for i in range(5)] + [sale(i, "BE", i, day) for i in range(4)] + [sale(1, None, 1, day), sale(9, "DE", 1, day)]
    held = [sale(0, "NL", 7, day), *feed[1:5], *feed[8:4:-1], feed[9], feed[9]]
    sales = inputs(spark, sales=feed).daily_sales
    copy = PartTable(spark, f"{tmp_path}/copy", reconcile.SLICED_SALES, reconcile.SLICE)
    copy.create(reconcile.with_load_date(inputs(spark, sales=held).daily_sales))
    report = rows_of(reconcile.reconcile(sales, copy, f"{tmp_path}/first"))
    load = day + dt.timedelta(days=1)
    assert report == collections.Counter([(load, day, "NL", 5, 5, 1, 1), (load, day, None, 1, 2, 0, 1), (load, day, "DE", 1, 0, 1, 0)])
    assert rows_of(copy.read()) == rows_of(reconcile.with_load_date(sales))
    assert rows_of(reconcile.reconcile(sales, copy, f"{tmp_path}/second")) == collections.Counter()


def test_refreshed_report_equals_a_new_one(spark, tmp_path):
    """Articles change weight, text, model and number of rows, are new or gone, or stay as they are."""
    text = lambda i, t="100% katoen": (i, "Y02", "Materiaal", t)
    sales = [sale(i, c, 10 + i) for i in range(1, 9) for c in ("NL", "BE")]
    old = inputs(spark, [article_row(i) for i in range(1, 8)], [text(i) for i in range(1, 9)], sales)
    new = inputs(
        spark, [article_row(1), article_row(2, grams=70), article_row(3), article_row(4, model="Wholesale"), article_row(5), article_row(5), article_row(7, mcc3="out"), article_row(8)],
        [text(i) for i in (1, 2, 4, 5, 7, 8)] + [text(3, "60% wol, 40% linnen")], sales,
    )
    before, after = DeclarationPipeline(old), DeclarationPipeline(replace(new, daily_sales=old.daily_sales))
    assert {r[0] for r in refresh.changed_articles(before, after).collect()} == {2, 3, 4, 5, 6, 7, 8}
    stored = PartTable(spark, f"{tmp_path}/report", after.report_b.schema, refresh.KEYS)
    stored.create(before.report_b)
    for run in ("first", "second"):
        assert rows_of(refresh.refresh_report(stored, before, after, f"{tmp_path}/{run}")) == rows_of(after.report_b)
