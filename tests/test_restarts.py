"""Reruns and restarts change nothing; stopped work resumes to the same result."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import inputs, sale
from compare import diff, spark_rows
from conftest import data_dir
from matwise.config import DEFAULT_SETTINGS
from matwise.plans import incremental, jobs
from matwise.sources import ingest
from matwise.sources.tables import SchemaMismatch, read_table, table_path


def same(a, b):
    x, y = diff(spark_rows(a), spark_rows(b))
    return not x and not y


def deliver(sales, feed, part):
    """Add one of two parts of the sales to the feed; every load date has rows in both."""
    half = F.pmod(F.xxhash64("article_id", "date_date", "loaded_at"), F.lit(2)) == part
    sales.where(half).coalesce(1).write.mode("append").parquet(feed)


def test_incremental_merge_resumes_and_ignores_merged_loads(spark, tmp_path):
    root = data_dir("sf0.001")
    sales = read_table(spark, root, "daily_sales")
    state = str(tmp_path / "state")
    v1 = incremental.merge_pending_loads(spark, sales, state, through=dt.date(2025, 4, 30))
    assert incremental.merge_pending_loads(spark, sales, state, through=dt.date(2025, 4, 30)) == v1
    # A stop during the next merge leaves half-written sums behind; they are redone.
    half = spark.createDataFrame([(dt.date(2025, 4, 1), 1, "XX", 1, 1, 0)], incremental.SUMS_SCHEMA).drop("v")
    half.write.parquet(f"{state}/sums/v={v1 + 1}")
    incremental.merge_pending_loads(spark, sales, state, through=dt.date(2025, 9, 30))
    final = incremental.incremental_sales_merge(spark, sales, state)
    again = incremental.incremental_sales_merge(spark, sales, state)
    expected = jobs.period_country_sales(spark, root)
    assert same(final, expected) and same(again, expected)


def test_merge_takes_the_later_part_of_a_load(spark, tmp_path):
    root, feed, state = data_dir("odd"), str(tmp_path / "feed"), str(tmp_path / "state")
    sales = read_table(spark, root, "daily_sales")
    for part in (0, 1):
        deliver(sales, feed, part)
        merged = incremental.incremental_sales_merge(spark, spark.read.parquet(feed), state)
    assert same(merged, jobs.period_country_sales(spark, root))


def test_merge_takes_corrected_and_withdrawn_loads(spark, tmp_path):
    # Made-up sales: two loads, the second corrected without a change of its row count.
    state, day = str(tmp_path / "state"), dt.date(2025, 6, 1)
    late = dt.datetime(2025, 7, 1, 3)
    feed = lambda *rows: inputs(spark, sales=rows).daily_sales
    totals = lambda sales: {(r.article_id, r.net_despatch_qty) for r in incremental.incremental_sales_merge(spark, sales, state).collect()}
    first = [sale(1, "NL", 5), sale(2, "BE", 7)]
    assert totals(feed(*first, sale(1, "NL", 10, day, late))) == {(1, 15), (2, 7)}
    assert totals(feed(*first, sale(1, "NL", 4, day, late))) == {(1, 9), (2, 7)}
    corrected = incremental.current_version(spark, state)
    assert totals(feed(*first)) == {(1, 5), (2, 7)}
    assert totals(feed(*reversed(first))) == {(1, 5), (2, 7)}
    assert incremental.current_version(spark, state) == corrected + 1


def test_a_feed_of_a_single_file_streams_whole(spark):
    totals = jobs.streaming_sales_totals(spark, data_dir("odd"))
    assert totals.agg(F.sum("n_rows")).first()[0] == read_table(spark, data_dir("odd"), "daily_sales").count()


def test_report_tables_are_written_per_period(spark):
    root = data_dir("sf0.001")
    other = replace(DEFAULT_SETTINGS, period_start=dt.date(2025, 1, 1), period_end=dt.date(2025, 3, 31))
    for job in (jobs.material_declaration_report, jobs.unmatched_declaration_report):
        year, quarter = job(spark, root), job(spark, root, other)
        assert all(f"period={DEFAULT_SETTINGS.period_tag}" in f for f in year.inputFiles())
        assert year.count() >= quarter.count() > 0


def test_ingest_checks_schema_before_writing(spark, tmp_path):
    bad = str(tmp_path / "bad.parquet")
    read_table(spark, data_dir("sf0.001"), "daily_sales").withColumn("net_despatch_qty", F.col("net_despatch_qty").cast("double")).write.parquet(bad)
    target = str(tmp_path / "sales")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_daily_sales(spark, bad, target)
    assert not (tmp_path / "sales").exists()


def test_ingest_rerun_replaces(spark, tmp_path):
    src = table_path(data_dir("odd"), "daily_sales")
    target = str(tmp_path / "sales")
    ingest.ingest_daily_sales(spark, src, target)
    table = ingest.ingest_daily_sales(spark, src, target)
    assert same(table, read_table(spark, data_dir("odd"), "daily_sales"))


def test_ingest_refuses_files_that_disagree_on_a_type(spark, tmp_path):
    source, target = str(tmp_path / "sales.parquet"), str(tmp_path / "table")
    sales = read_table(spark, data_dir("sf0.001"), "daily_sales").limit(50)
    sales.write.parquet(source)
    sales.withColumn("net_despatch_qty", F.col("net_despatch_qty").cast("int")).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="net_despatch_qty|MERGE"):
        ingest.ingest_daily_sales(spark, source, target)
    assert not (tmp_path / "table").exists()
