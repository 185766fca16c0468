"""Reports side by side, against reports made one at a time from corrected or cut inputs."""

import collections
import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import article_row, inputs, sale
from conftest import data_dir
from matwise.config import DEFAULT_SETTINGS
from matwise.operators import comparison, sales
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline
from matwise.sources.tables import DeclarationInputs


def summed(pipeline, *keys):
    rows = pipeline.report_b.groupBy(*keys).agg(F.coalesce(F.sum("Total_Weight"), F.lit(0.0))).collect()
    return {tuple(r[:-1]): round(r[-1], 2) for r in rows}


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
def test_periods_and_reruns_equal_single_reports(spark, catalog):
    root = data_dir(catalog)
    tables = DeclarationInputs.load(spark, root)
    half = lambda a, b: DeclarationPipeline(tables, dataclasses.replace(DEFAULT_SETTINGS, period_start=a, period_end=b))
    earlier = dataclasses.replace(tables, daily_sales=tables.daily_sales.where("loaded_at < timestamp'2026-01-02 00:00:00'"))
    pairs = {
        "period": (half(dt.date(2025, 1, 1), dt.date(2025, 6, 30)), half(dt.date(2025, 7, 1), dt.date(2025, 12, 31))),
        "rerun": (DeclarationPipeline(earlier), DeclarationPipeline(tables)),
    }
    want = set()
    for name, runs in pairs.items():
        before, after = (summed(p, "Material", "country_code", "mcc_3_name") for p in runs)
        want |= {(name, *k, before.get(k, 0.0), after.get(k, 0.0), round(after.get(k, 0.0) - before.get(k, 0.0), 2)) for k in {*before, *after}}
    got = [tuple(r) for r in jobs.declaration_period_comparison(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_error_impact_equals_reports_from_corrected_tables(spark):
    root = data_dir("odd")
    t = DeclarationInputs.load(spark, root)
    plain = lambda c: F.lower(comparison.trimmed(F.col(c)))
    corrected = {
        "sales_repeats": dataclasses.replace(t, daily_sales=t.daily_sales.distinct()),
        "article_repeats": dataclasses.replace(t, articles=t.articles.distinct()),
        "country_code": dataclasses.replace(t, daily_sales=t.daily_sales.withColumn("country_code", F.upper(comparison.trimmed(F.col("country_code"))))),
        "business_model": dataclasses.replace(t, articles=t.articles.withColumn(
            "business_model_desc", F.when(plain("business_model_desc") == "private label", "Private label").otherwise(F.col("business_model_desc")))),
        "scope_names": dataclasses.replace(
            t, articles=t.articles.withColumn("mcc_3_name", plain("mcc_3_name")).withColumn("preferred_supplier_name", plain("preferred_supplier_name")),
            scope_categories=t.scope_categories.select(plain("mcc_3_name").alias("mcc_3_name")),
            scope_suppliers=t.scope_suppliers.select(plain("supplier_name").alias("supplier_name"))),
    }

    def unrounded(tables):
        p = DeclarationPipeline(tables)
        from matwise.operators import reports
        rows = reports.filter_scope(p.components, tables.scope_categories, tables.scope_suppliers)
        return {r[0]: r[1] or 0.0 for r in rows.groupBy("Material").agg(F.sum("Material_Weight_kg")).collect()}

    got = collections.defaultdict(dict)
    for r in jobs.declaration_error_impact(spark, root).collect():
        assert r.Material not in got[r.correction]
        got[r.correction][r.Material] = (r.reported_kg, r.corrected_kg)
    assert set(got) == set(comparison.CORRECTIONS) - {"reported"}
    before = unrounded(t)
    for name, tables in corrected.items():
        after = unrounded(tables)
        assert set(got[name]) == {*before, *after}
        for material, pair in got[name].items():
            assert pair == pytest.approx((before.get(material, 0.0), after.get(material, 0.0)), rel=1e-9, abs=1e-9), (name, material)


def test_decimal_percents_and_all_corrections_together(spark):
    """Worked by hand: 1 kg an article, 10 sold as ``NL`` in two equal rows and 10 as ``nl ``."""
    texts = {1: "97,5% katoen, 2.5% wol", 2: "50% katoen/ 50% wol.", 3: "12.25% Linnen"}
    made = inputs(
        spark, articles=[article_row(i, grams=1000) for i in texts] + [article_row(1, grams=1000)],
        properties=[(i, "Y02", "Materiaal", text) for i, text in texts.items()], sales=[sale(i, c, 10) for i in texts for c in ("NL", "NL", "nl ")],
    )
    p = DeclarationPipeline(made)
    impact = comparison.error_impact(made, p.article_materials_parsed, p.weights, sales.filter_period(made.daily_sales), p.settings)
    got = {(r.correction, r.Material): (r.reported_kg, r.corrected_kg) for r in impact.collect()}
    reported = {"katoen": 40 * 0.05 + 20 * 0.5, "wol": 40 * 0.25 + 20 * 0.5, "linnen": 20 * 12.25}
    assert got["decimal_percent", "katoen"] == pytest.approx((reported["katoen"], 40 * 0.975 + 10))
    assert got["decimal_percent", "wol"] == pytest.approx((reported["wol"], 40 * 0.025 + 10))
    assert got["decimal_percent", "linnen"] == pytest.approx((reported["linnen"], 20 * 0.1225))
    assert got["all", "katoen"][1] == pytest.approx(20 * 0.975 + 20 * 0.5)
    assert got["country_code", "linnen"] == pytest.approx((reported["linnen"], 30 * 12.25))


def test_views_by_catalog_name(spark):
    root = data_dir("odd")
    for _ in range(2):  # a second run replaces the views
        rows = jobs.catalog_review_views(spark, root).collect()
    combined = jobs.combined_article_sales(spark, root)
    matched, others = spark.table("matched_articles_view"), spark.table("non_matched_articles_view")
    assert matched.columns == others.columns == combined.columns
    counts = jobs.combined_row_counts(spark, root).first()
    assert sum(r.n_rows for r in rows) == counts.combined_rows == matched.count() + others.count()
    private = [r for r in rows if r.view_name == "matched_articles_view" and r.business_model_desc == "Private label"]
    assert [r.n_rows for r in private] == [counts.matched_private_label]
    want = combined.where("size(components) = 0").groupBy("business_model_desc").agg(F.count("*"), F.countDistinct("article_id"), F.sum("net_despatch_qty"))
    assert {tuple(r)[1:] for r in rows if r.view_name != "matched_articles_view"} == {tuple(r) for r in want.collect()}
