"""Held-out quality of the learned estimates and the shape of their output."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from matwise.operators import learn
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_main_material_beats_category_majority(spark, sf):
    p = DeclarationPipeline.load(spark, data_dir(sf))
    r = learn.evaluate_main_material(p.inputs.articles, p.article_materials_parsed)
    assert r["accuracy"] >= r["baseline"] + 0.05, r


def test_main_material_output(spark):
    root = data_dir("sf0.01")
    p = DeclarationPipeline.load(spark, root)
    out = jobs.main_material_prediction(spark, root)
    vocab = {r[0] for r in p.inputs.material_names.collect()}
    rows = out.collect()
    assert len({r["article_id"] for r in rows}) == len(rows)
    assert all(r["material"] in vocab and 0 <= r["confidence"] <= 1 for r in rows)
    labelled = learn.main_material_labels(p.article_materials_parsed)
    assert out.join(labelled, "article_id").count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_weight_imputation_no_worse_than_category_median(spark, sf):
    r = learn.evaluate_weight_imputation(jobs.read_table(spark, data_dir(sf), "articles"))
    assert r["model"] <= r["baseline"] + 1e-9, r


def test_weight_imputation_output(spark):
    root = data_dir("odd")
    articles = jobs.read_table(spark, root, "articles")
    out = jobs.article_weight_imputation(spark, root)
    w = F.col("article_gross_weight_num")
    plausible = articles.where((w >= 1) & (w <= 250000)).select("article_id").distinct()
    expected = articles.select("article_id").distinct().join(plausible, "article_id", "left_anti")
    rows = out.collect()
    assert sorted(r["article_id"] for r in rows) == sorted(r[0] for r in expected.collect())
    assert all(1 <= r["weight_g"] <= 250000 for r in rows)
