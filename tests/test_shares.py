"""Estimated material shares and their ranges, tried on articles whose composition is hidden."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from matwise.operators import reports, shares
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    """The sf0.1 articles: evidence, known shares, and gross kilograms of those in Report B."""
    p, folder = DeclarationPipeline.load(spark, data_dir("sf0.1")), str(tmp_path_factory.mktemp("known"))
    declared = reports.filter_scope(p.declared, p.inputs.scope_categories, p.inputs.scope_suppliers)
    tables = {
        "evidence": shares.article_evidence(p.inputs.articles, p.article_materials, p.inputs.material_aliases),
        "shares": shares.known_shares(p.article_materials_parsed),
        "kg": declared.groupBy("article_id").agg((F.sum(F.col("net_despatch_qty") * F.col("article_gross_weight_num")) / 1000.0).alias("kg")),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return [spark.read.parquet(f"{folder}/{name}") for name in tables]


def test_estimates_beat_category_means(known):
    model, means = shares.evaluate_shares(known[0], known[1])
    assert model <= 0.8 * means


def test_ranges_hold_hidden_totals(known):
    evidence, parts, kg = known
    kg, held = kg.join(parts.select("article_id").distinct(), "article_id"), []
    for seed in range(12):
        hidden = kg.where(F.pmod(F.xxhash64("article_id", F.lit(seed)), F.lit(5)) == 0)
        groups = shares.learn_groups(evidence, parts.join(hidden, "article_id", "left_anti"))
        ranges = shares.total_ranges(hidden, shares.expected_materials(evidence, groups))
        totals = parts.join(hidden, "article_id").groupBy("Material").agg(F.sum(F.col("share") * F.col("kg")).alias("total"), F.count("*").alias("n"))
        held += [r[0] for r in totals.where("n >= 30").join(ranges, "Material", "left").select(F.coalesce(F.col("total").between(F.col("low_kg"), F.col("high_kg")), F.lit(False))).collect()]
    assert len(held) > 20 and 0.8 <= sum(held) / len(held) <= 0.98, (sum(held), len(held))


def test_every_row_of_report_c_keeps_its_kilograms(spark):
    root = data_dir("odd")
    rows = jobs.unmatched_weight_by_material(spark, root).groupBy(*reports.DECLARATION_KEYS).agg(F.sum("share").alias("share"), F.sum("estimated_kg").alias("kg")).collect()
    report = {tuple(r)[:-1]: r.Total_Weight for r in jobs.unmatched_declaration_report(spark, root).collect()}
    assert {tuple(r)[:-2] for r in rows} == set(report)
    for r in rows:
        assert r.share == pytest.approx(1, abs=1e-6) and r.kg == pytest.approx(report[tuple(r)[:-2]], abs=1e-6)
    totals = jobs.material_totals_with_range(spark, root).collect()
    assert sum(r.estimated_kg for r in totals) == pytest.approx(sum(report.values()))
    assert all(r.low_kg <= r.high_kg for r in totals) and len({r.Material for r in totals}) == len(totals)
