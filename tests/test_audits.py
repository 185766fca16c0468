"""Audit samples, imputed weights and ranges over composition choices, against plain computations."""

import itertools
import statistics

import pytest
from pyspark.sql import functions as F

from builders import article_row, inputs, sale
from conftest import data_dir
from matwise.operators import audit, choices, learn, reports, sales
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline


def test_choice_range_equals_reports_of_every_choice(spark):
    texts = {
        1: ["100% katoen", "60% katoen, 40% wol", "onbekend"],
        2: ["50% wol, 50% wol", "100% linnen"],
        3: ["100% katoen"],
    }
    articles = [article_row(1, grams=100), article_row(1, grams=300), article_row(2, grams=500), article_row(3, grams=200)]
    sold = [sale(1, "NL", 10), sale(1, "BE", 5), sale(2, "NL", -7), sale(3, "NL", 4)]  # article 2: more returned than sent

    def pipeline(chosen):
        rows = [(i, "Y02", "Materiaal", text) for i, own in chosen.items() for text in own]
        return DeclarationPipeline(inputs(spark, articles=articles, properties=rows, sales=sold))

    def kilograms(p):
        rows = reports.filter_scope(p.components, p.inputs.scope_categories, p.inputs.scope_suppliers)
        return dict(rows.groupBy("Material").agg(F.sum("Material_Weight_kg")).collect())

    every = [kilograms(pipeline({i: [t] for i, t in zip(texts, chosen)})) for chosen in itertools.product(*texts.values())]
    p = pipeline(texts)
    reported = kilograms(p)
    percents = choices.material_percents(choices.candidate_texts(p.clean_properties), p.inputs.material_aliases, p.inputs.material_names)
    weights = choices.scope_weight(sales.attach_weights(p.enriched, p.weights), p.inputs.scope_categories, p.inputs.scope_suppliers)
    got = {r.Material: r for r in choices.composition_choice_range(percents, weights).collect()}
    assert set(got) == {m for kg in every for m in kg}
    for material, r in got.items():
        totals = [kg.get(material, 0.0) for kg in every]
        assert (r.reported_kg, r.low_kg, r.high_kg) == pytest.approx((reported.get(material, 0.0), min(totals), max(totals)))
    assert {m: r.n_articles for m, r in got.items()} == {"katoen": 1, "wol": 2, "linnen": 1}


@pytest.mark.parametrize("catalog", ["sf0.01", "odd"])
def test_imputed_weights_replace_only_implausible_ones(spark, catalog):
    root = data_dir(catalog)
    keys = reports.DECLARATION_KEYS
    got = jobs.imputed_weight_declaration(spark, root).collect()
    report = {tuple(r[k] for k in keys): r.Total_Weight for r in jobs.unmatched_declaration_report(spark, root).collect()}
    assert {tuple(r[k] for k in keys): r.Recorded_Weight for r in got} == report and len(got) == len(report)
    recorded = {}
    for i, grams in jobs.read_table(spark, root, "articles").select("article_id", "article_gross_weight_num").collect():
        recorded.setdefault(i, []).append(grams)
    estimate = {}
    for r in got:
        weights = [w for w in recorded[r.article_id] if w is not None and 1 <= w <= 250_000]
        if not r.imputed:
            assert r.weight_g is None and r.Total_Weight == r.Recorded_Weight
            continue
        assert len(weights) < len(recorded[r.article_id]) and 1 <= r.weight_g <= 250_000
        assert estimate.setdefault(r.article_id, r.weight_g) == r.weight_g
        assert not weights or min(weights) <= r.weight_g <= max(weights)
    assert any(r.imputed for r in got)


def test_imputed_total_by_hand(spark):
    """Article 1 has a plausible weight beside a missing one; article 2 only one above the cap."""
    articles = [article_row(1, grams=400), article_row(1, grams=None), article_row(2, grams=900_000), article_row(3, grams=150)]
    p = DeclarationPipeline(inputs(spark, articles=articles, sales=[sale(i, "NL", 10) for i in (1, 2, 3)]))
    estimates = learn.estimate_weights(p.inputs.articles)
    rows = reports.imputed_declaration_report(p.unmatched, estimates, p.inputs.scope_categories, p.inputs.scope_suppliers)
    got = {r.article_id: (r.Recorded_Weight, r.imputed, r.weight_g, r.Total_Weight) for r in rows.collect()}
    # Two master rows and two weights of article 1 make four rows, two of them without a weight.
    assert got[1] == (8.0, True, 400, 16.0)
    assert got[2] == (9000.0, True, got[2][2], got[2][2] / 100) and got[2][2] in (150, 400)
    assert got[3] == (1.5, False, None, 1.5)


def test_sample_estimates_average_to_the_totals(spark):
    kg = {i: float(1 + i % 17) if i % 40 else 500.0 + i for i in range(1, 401)}
    population = spark.createDataFrame(list(kg.items()), "article_id long, declared_kg double").coalesce(1).cache()
    groups = {"all": lambda i: True, "heavy": lambda i: i % 40 == 0, "light": lambda i: i % 40 != 0}
    estimates = {name: [] for name in groups}
    for seed in range(120):
        drawn = audit.draw_sample(population, 60, seed).collect()
        assert len({r.article_id for r in drawn}) == 60
        assert all(r.estimate_kg >= r.declared_kg == kg[r.article_id] for r in drawn)
        for name, member in groups.items():
            estimates[name].append(sum(r.estimate_kg for r in drawn if member(r.article_id)))
    for name, member in groups.items():
        assert statistics.mean(estimates[name]) == pytest.approx(sum(w for i, w in kg.items() if member(i)), rel=0.03), name
    again = audit.draw_sample(population.orderBy(F.col("article_id").desc()), 60, 119).collect()
    assert sorted(again) == sorted(drawn)
    everyone = audit.draw_sample(population, 400, 1).collect()
    assert {r.article_id: r.estimate_kg for r in everyone} == kg
    population.unpersist()
