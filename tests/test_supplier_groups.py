"""Groups of supplier names against a comparison of all pairs."""

import collections
import unicodedata

import pytest

from builders import article_row
from conftest import data_dir
from matwise.operators import supplier_groups
from matwise.plans.jobs import read_table
from matwise.sources import schemas


def form(name):
    return "".join(c for c in name.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_groups(uses, listed):
    """``uses`` holds (id, name) of every articles row."""
    rows = collections.Counter(name for _, name in uses if name is not None)
    names = sorted({*rows, *(n for n in listed if n is not None)})
    ids = collections.defaultdict(set)
    for i, name in uses:
        if i is not None and name is not None:
            ids[name].add(i)
    group = {n: n for n in names}
    for a in names:
        for b in names:
            f, g = form(a), form(b)
            linked = (f and f == g) or (min(len(f), len(g)) >= 12 and one_edit(f, g)) or ids[a] & ids[b]
            if linked and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {n: new if root == old else root for n, root in group.items()}
    out = set()
    for n in names:
        members = [m for m in names if group[m] == group[n]]
        main = min(members, key=lambda m: (-rows[m], m))
        out.add((n, main, rows[n], n in listed, n not in listed and any(m in listed for m in members)))
    return out


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
def test_groups_of_catalog(spark, catalog):
    articles, listed = (read_table(spark, data_dir(catalog), t) for t in ("articles", "scope_suppliers"))
    want = plain_groups(
        [tuple(r) for r in articles.select("preferred_supplier_id", "preferred_supplier_name").collect()], {r[0] for r in listed.collect()}
    )
    got = [tuple(r) for r in supplier_groups.supplier_identity_groups(articles, listed).collect()]
    assert len(got) == len(want) and set(got) == want


def test_groups_of_odd_names(spark):
    """Names made up for the test: chains of single edits, other scripts, names without letters, shared and missing ids."""
    uses = [
        (1, "Noordzee Textiel"), (2, "Noordzee  Textiel B"), (3, "NOORDZEE-TEXTIEL BV"), (4, "Noordzee Textjel"), (5, "Noordzie Textjel"),
        (6, "Oordzee Textiel"), (7, "Bovel"), (8, "Bovil"), (9, "Bovel B.V."), (10, "BOVEL BV "), (11, "***"), (12, "--"), (13, ""),
        (14, "Текстиль Север"), (15, "текстиль-север"), (16, "Ткань"), (16, "Ткань Юг"), (None, "Zonder"), (None, "Ander"), (17, None),
        (18, "aaaaaaaaaaaa"), (19, "aaaaaaaaaaaaa"), (20, "aaaaaaaaaaa"), (21, "Firma ١٢٣٤٥٦٧٨"), (22, "Firma ١٢٣٤٥٦٧٩"), (10, "BOVEL BV "),
    ]
    listed = {"Noordzee Textiel", "bovel b v", "Ткань Юг", "Onbekend", "***"}
    articles = spark.createDataFrame(
        [article_row(n, preferred_supplier_id=i, preferred_supplier_name=name) for n, (i, name) in enumerate(uses)], schemas.ARTICLES
    )
    scope = spark.createDataFrame([(n,) for n in [*listed, "***", None]], schemas.SCOPE_SUPPLIERS)
    got = [tuple(r) for r in supplier_groups.supplier_identity_groups(articles, scope).collect()]
    want = plain_groups(uses, listed)
    assert len(got) == len(want) and set(got) == want


def test_empty_tables(spark):
    empty = [spark.createDataFrame([], schema) for schema in (schemas.ARTICLES, schemas.SCOPE_SUPPLIERS)]
    assert supplier_groups.supplier_identity_groups(*empty).collect() == []
