"""Physical plan checks: no Python in the hot path, no pair-producing joins, pushed-down scans."""

from builders import inputs, sale
from conftest import data_dir
from matwise.operators import quality
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline
from matwise.sources import schemas


def _plan(df) -> str:
    """The executed plan; after adaptive execution only its final plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_reports_run_without_python_or_cartesian_products(spark):
    p = DeclarationPipeline.load(spark, data_dir("sf0.001"))
    for name in ["report_a", "report_b", "report_c"]:
        df = getattr(p, name)
        df.collect()
        plan = _plan(df)
        assert "EvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_sales_scan_prunes_and_pushes_filters(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(jobs.period_country_sales(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(date_date,2025-01-01)" in scan and "LessThanOrEqual(date_date,2025-12-31)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "fascia_code" not in read_schema and "loaded_at" not in read_schema


def test_property_export_is_scanned_once_per_report(spark):
    df = DeclarationPipeline.load(spark, data_dir("sf0.001")).report_b
    df.collect()
    scans = [l for l in _plan(df).splitlines() if "FileScan parquet" in l and "property_text" in l]
    assert len(scans) == 1


def test_composition_parse_adds_no_shuffle(spark):
    p = DeclarationPipeline.load(spark, data_dir("sf0.001"))
    plan = _plan(p.article_materials_parsed)
    # Only the pivot (article, label) and the per-article record shuffle on article_id.
    assert plan.count("Exchange hashpartitioning(article_id") == 2
    assert "Exchange hashpartitioning(text" not in plan and "Exchange hashpartitioning(composition_text" not in plan


def test_property_codes_are_filtered_in_the_scan(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.select_material_properties(spark, data_dir("sf0.001"))
        df.collect()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan and "In(property_code" in plan


def test_copies_are_counted_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_COUNTED_AT_ONCE", 10, raising=False)
    rows = [sale(i % 60, "NL", 1) for i in range(95)] + [sale(None, None, 2)] * 2
    found = quality.duplicate_sales_rows(spark.createDataFrame(rows, schemas.DAILY_SALES))
    assert {(r.article_id, r.copies) for r in found.collect()} == {(None, 2), *((i, 2) for i in range(35))}
    assert found.rdd.getNumPartitions() == 10
