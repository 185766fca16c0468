"""Hand-derived composition cases: raw property text -> components and alias flag."""

import pytest

from builders import inputs
from matwise.plans.pipeline import DeclarationPipeline

CASES = [
    ("100% Katoen", [("katoen", 100)], False),
    ("80% katoen, 20% elastan", [("katoen", 80), ("elastaan", 20)], True),
    ("65% polyester/35% viscose", [("polyester", 65), ("viscose", 35)], True),
    ("wol", [("wol", 100)], False),
    ("katoen/polyester", [("katoen", 100), ("polyester", 100)], True),
    ("97.5% katoen, 2.5% lycra", [("katoen", 975), ("elastaan", 25)], True),
    ("97,5% katoen", [("katoen", 5)], False),
    ("80 % katoen", [("katoen", 100)], False),
    ("0% wol, 100% acryl", [("wol", 0), ("acryl", 100)], False),
    ("60% katoen, 40% onbekend", [("katoen", 60)], False),
    ("100% biologisch katoen", [], False),
    ("80% katoen 20% polyester", [], False),
    ("100% velvet", [], True),
    ("100% Suède", [("suede", 100)], True),
    ("50% nylon, 50% polyamide", [("polyamide", 50), ("polyamide", 50)], True),
    ("viscose 70%, linen 30%.", [("viscose", 70), ("linnen", 30)], True),
    ("100% coated  leer", [("leer", 100)], True),
    ("100% lycra®", [("elastaan", 100)], True),
    ("100% katoen ®", [], False),
    ("100% tencel™", [], False),
    ("95% cotton, 5% elastane", [("katoen", 95)], True),
    ("", [], False),
    ("100% katoen", [("katoen", 100)], False),
    ("100%\u001ckatoen", [("katoen", 100)], False),
    ("ＫＡＴＯＥＮ", [("katoen", 100)], False),
    ("a,,katoen/", [("katoen", 100)], False),
]


@pytest.fixture(scope="module")
def parsed(spark):
    props = [(i, "Y02", "Materiaal", text) for i, (text, _, _) in enumerate(CASES)]
    props.append((len(CASES), "Y02", "Materiaal", None))
    p = DeclarationPipeline(inputs(spark, properties=props))
    rows = p.article_materials_parsed.collect()
    return {r["article_id"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(parsed, i):
    text, components, flag = CASES[i]
    row = parsed[i]
    assert [(c["material"], c["pct"]) for c in row["components"]] == components, text
    assert row["alias_flag"] is flag, text
    assert [c["pos"] for c in row["components"]] == sorted(c["pos"] for c in row["components"])


def test_null_text_gives_empty_components(parsed):
    row = parsed[len(CASES)]
    assert row["composition_text"] is None
    assert row["components"] == [] and row["alias_flag"] is False


def test_fragments_keep_positions_and_empty_pieces(spark):
    props = [(1, "Y02", "Materiaal", "a,,b/")]
    p = DeclarationPipeline(inputs(spark, properties=props))
    rows = sorted((r["pos"], r["fragment"]) for r in p.tokens.collect())
    assert rows == [(0, "a"), (1, ""), (2, "b"), (3, "")]


def test_normalised_names(spark):
    texts = ["  coated  leer ", "suède", "lycra®", "katoen ®", "tencel™", "ﬁbre 12%x"]
    props = [(i, "Y02", "Materiaal", t) for i, t in enumerate(texts)]
    p = DeclarationPipeline(inputs(spark, properties=props))
    names = {r["text"]: r["name"] for r in p.normalized.collect()}
    assert names["  coated  leer "] == "coated leer"
    assert names["suède"] == "suede"
    assert names["lycra®"] == "lycra"
    assert names["katoen ®"] == "katoen "
    assert names["tencel™"] == "tencelTM"
    assert names["ﬁbre 12%x"] == "fibre  x"
