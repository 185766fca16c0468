"""A seven-article declaration worked out by hand (all rows are made up for the test)."""

import datetime as dt

import pytest

from builders import article_row, inputs, sale
from matwise.operators import properties, reports
from matwise.plans.pipeline import DeclarationPipeline


@pytest.fixture(scope="module")
def pipeline(spark):
    arts = [
        article_row(1, grams=200),
        article_row(2, grams=100),
        article_row(3, model="Wholesale", mcc1="Men", bss2="Jeans", grams=500),
        article_row(4, model="Wholesale", mcc1="Home", bss2="Rugs", grams=300000),
        article_row(5, mcc1="Men", bss2="Knit", grams=400),
        article_row(6, supplier="S2", grams=50),
    ]
    props = [
        (1, "Y02", "Materiaal", "80% Katoen, 20% Elastan"),
        (2, "Y02", "Materiaal", "100% polyester"),
        (3, "Y02", "Materiaal", "100% katoen"),
        (4, "Y02", "Materiaal", "100% velvet"),
        (5, "Y02", "Materiaal", "100% wol"),
        (6, "QBC", "Materiaal", "katoen"),
        (7, "V01", "Materiaal voering", "nylon"),
    ]
    sales = [
        sale(1, "NL", 6, dt.date(2025, 1, 1)),
        sale(1, "NL", 4, dt.date(2025, 12, 31)),
        sale(1, "NL", 99, dt.date(2024, 12, 31)),
        sale(1, "BE", 5),
        sale(1, "DE", 99),
        sale(2, "NL", 10),
        sale(3, "NL", 2),
        sale(4, "NL", 1),
        sale(5, "BE", 3),
        sale(6, "NL", 8),
        sale(7, "NL", 4),
    ]
    vocabulary = ["katoen", "elastaan", "polyester", "wol", "polyamide"]
    aliases = [("elastan", "elastaan"), ("polyester", "polyester"), ("velvet", "fluweel"), ("nylon", "polyamide")]
    return DeclarationPipeline(inputs(spark, arts, props, sales, vocabulary=vocabulary, aliases=aliases))


def test_counts(pipeline):
    c = reports.pipeline_counts(pipeline.combined).first()
    assert (c["combined_rows"], c["matched_private_label"]) == (8, 4)
    assert pipeline.matched.count() == 5
    assert sorted(r["article_id"] for r in pipeline.unmatched.collect()) == [4, 6, 7]
    assert reports.alias_usage_count(pipeline.combined).first()[0] == 4


def test_fallback_coverage(pipeline):
    rows = properties.fallback_coverage(pipeline.collapsed).collect()
    assert [(r["size_list_other"], r["count"]) for r in rows] == [(1, 1)]


def test_report_a(pipeline):
    rows = [tuple(r) for r in pipeline.report_a.collect()]
    assert rows == [
        ("Women", "Tops", "katoen", 60.0, 2.4, 4.0),
        ("Women", "Tops", "polyester", 25.0, 1.0, 4.0),
        ("Women", "Tops", "elastaan", 15.0, 0.6, 4.0),
    ]


def test_report_b(pipeline):
    rows = {(r["article_id"], r["country_code"], r["Material"]): r["Total_Weight"] for r in pipeline.report_b.collect()}
    assert rows == {
        (1, "NL", "katoen"): 1.6,
        (1, "NL", "elastaan"): 0.4,
        (1, "BE", "katoen"): 0.8,
        (1, "BE", "elastaan"): 0.2,
        (2, "NL", "polyester"): 1.0,
        (5, "BE", "wol"): 1.2,
    }
    totals = reports.report_totals(pipeline.report_b).first()
    assert (totals["total_net_despatch_qty"], totals["total_weight"]) == (43, 5.2)


def test_report_c(pipeline):
    rows = [(r["article_id"], r["Total_Weight"]) for r in pipeline.report_c.collect()]
    assert rows == [(4, 300.0)]
    totals = reports.report_totals(pipeline.report_c).first()
    assert (totals["total_net_despatch_qty"], totals["total_weight"]) == (1, 300.0)


def test_empty_report_totals_are_null(spark):
    p = DeclarationPipeline(inputs(spark))
    t = reports.report_totals(p.report_b).first()
    assert t["total_net_despatch_qty"] is None and t["total_weight"] is None


def test_duplicate_articles_multiply_rows(spark):
    arts = [article_row(1, grams=100), article_row(1, grams=100), article_row(2, grams=100), article_row(2, grams=200)]
    props = [(1, "Y02", "Materiaal", "katoen"), (2, "Y02", "Materiaal", "katoen")]
    p = DeclarationPipeline(inputs(spark, arts, props, [sale(1, "NL", 1), sale(2, "NL", 1)]))
    per_article = {}
    for r in p.combined.collect():
        per_article[r["article_id"]] = per_article.get(r["article_id"], 0) + 1
    # Exact copies pair twice with the sales row; differing copies twice more with the weights.
    assert per_article == {1: 2, 2: 4}


def test_null_category_groups_and_non_positive_totals(spark):
    arts = [article_row(1, bss2=None), article_row(2, mcc1="A", bss2="B"), article_row(3, mcc1="C", bss2="D")]
    props = [(1, "Y02", "Materiaal", "katoen"), (2, "Y02", "Materiaal", "katoen"), (3, "Y02", "Materiaal", "katoen")]
    sales = [sale(1, "NL", 5), sale(2, "NL", -5), sale(3, "NL", 0)]
    p = DeclarationPipeline(inputs(spark, arts, props, sales))
    assert p.report_a.count() == 0
    groups = {(r["mcc_1_name"], r["bss_2_name"]) for r in p.group_rows.collect()}
    assert groups == {("A", "B"), ("C", "D")}


def test_published_views(spark, pipeline):
    matched = reports.publish_views(pipeline.matched, pipeline.unmatched)
    assert matched.count() == 5
    assert spark.table(reports.UNMATCHED_VIEW).count() == 3
    assert spark.sql(f"SELECT count(*) FROM {reports.MATCHED_VIEW} WHERE alias_flag").first()[0] == 3
