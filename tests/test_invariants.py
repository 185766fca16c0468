"""Properties that must hold on any input."""

from conftest import data_dir
from matwise.operators import reports
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline


def test_matched_and_unmatched_partition_combined(spark):
    p = DeclarationPipeline.load(spark, data_dir("odd"))
    assert p.matched.count() + p.unmatched.count() == p.combined.count()


def test_weight_is_conserved_when_percents_add_to_100(spark):
    from pyspark.sql import functions as F

    p = DeclarationPipeline.load(spark, data_dir("sf0.001"))
    comps = p.components
    per_row = comps.groupBy("article_id", "country_code", "article_gross_weight_num", "net_despatch_qty").agg(
        F.sum("Percentage").alias("pct"), F.sum("Material_Weight_kg").alias("kg")
    )
    for r in per_row.where(F.col("pct") == 100).collect():
        assert abs(r["kg"] - r["article_gross_weight_num"] * r["net_despatch_qty"] / 1000) < 1e-6


def test_shares_add_to_100_per_group(spark):
    from pyspark.sql import functions as F

    report = jobs.material_share_report(spark, data_dir("sf0.01"))
    totals = report.where(F.col("Total_Material_Weight_kg") >= 0).groupBy("mcc_1_name", "bss_2_name").agg(
        F.sum("Material_Share_Percentage").alias("s"), F.min("Total_Material_Weight_kg").alias("m"), F.count("*").alias("n")
    )
    for r in totals.collect():
        assert abs(r["s"] - 100) <= 0.01 * r["n"]


def test_partitioning_does_not_change_results(spark):
    root = data_dir("sf0.001")
    before = sorted(jobs.material_declaration_report(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.material_declaration_report(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_capped_weights_never_exceed_raw(spark):
    root = data_dir("odd")
    key = lambda r: tuple(r[:8])
    raw = {key(r): r["Total_Weight"] for r in jobs.material_declaration_report(spark, root).collect()}
    capped = {key(r): r["Total_Weight"] for r in jobs.capped_weight_declaration(spark, root).collect()}
    assert raw.keys() == capped.keys()
    assert all(abs(capped[k]) <= abs(raw[k]) + 1e-9 for k in raw if raw[k] is not None)


def test_monthly_weights_add_up_to_period(spark):
    from pyspark.sql import functions as F

    root = data_dir("sf0.001")
    monthly = jobs.monthly_material_weight(spark, root).groupBy("country_code", "Material").agg(F.sum("kg").alias("kg"))
    period = jobs.country_material_weight(spark, root)
    m = {(r[0], r[1]): r[2] for r in monthly.collect()}
    p = {(r[0], r[1]): r[2] for r in period.collect()}
    assert m.keys() == p.keys()
    assert all(abs(m[k] - p[k]) < 1e-6 for k in m)


def test_rollup_levels_add_up(spark):
    from pyspark.sql import functions as F

    r = jobs.material_hierarchy_rollup(spark, data_dir("sf0.001"))
    per = r.groupBy("level", "Material").agg(F.sum("kg").alias("kg")).collect()
    top = {x["Material"]: x["kg"] for x in per if x["level"] == 0}
    for x in per:
        assert abs(x["kg"] - top[x["Material"]]) < 1e-6


def test_totals_of_reports(spark):
    p = DeclarationPipeline.load(spark, data_dir("sf0.001"))
    t = reports.report_totals(p.report_b).first()
    rows = p.report_b.collect()
    assert t["total_net_despatch_qty"] == sum(r["net_despatch_qty"] for r in rows)
    assert abs(t["total_weight"] - sum(r["Total_Weight"] for r in rows if r["Total_Weight"] is not None)) < 1e-6
