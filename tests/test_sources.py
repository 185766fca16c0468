"""Tables of several files, one of which lacks a column."""

import datetime as dt

import pytest

from builders import article_row, inputs, sale
from matwise.plans import jobs
from matwise.sources import ingest, tables

DROPPED = {"article_properties": "property_desc", "daily_sales": "fascia_code", "articles": "bss_1_name"}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("catalog"))
    made = inputs(spark, [article_row(1)], [(1, "Y02", "Materiaal", "100% katoen")], [sale(1, "NL", 3, dt.date(2025, 2, 1))])
    for name in tables.schemas.TABLES:
        rows = getattr(made, name).coalesce(1)
        rows.write.parquet(tables.table_path(root, name))
        if name in DROPPED:
            rows.write.mode("append").parquet(tables.table_path(root, name))
            rows.drop(DROPPED[name]).write.parquet(f"{root}/short/{name}.parquet")
            rows.write.mode("append").parquet(f"{root}/short/{name}.parquet")
        else:
            rows.write.parquet(f"{root}/short/{name}.parquet")
    return root


@pytest.mark.parametrize("name", DROPPED)
def test_readers_and_loads_refuse_a_file_without_a_column(spark, catalog, tmp_path, name):
    assert tables.read_table(spark, catalog, name).count() == 2
    with pytest.raises(tables.SchemaMismatch, match=DROPPED[name]):
        tables.read_table(spark, f"{catalog}/short", name)
    with pytest.raises(tables.SchemaMismatch, match=DROPPED[name]):
        ingest.ingest(spark, tables.table_path(f"{catalog}/short", name), name, f"{tmp_path}/target")
    assert not (tmp_path / "target").exists()


def test_yearly_run_refuses_it_and_partitioned_tables_pass(spark, catalog, tmp_path):
    with pytest.raises(tables.SchemaMismatch):
        jobs.annual_declaration_run(spark, f"{catalog}/short")
    loaded = ingest.ingest_daily_sales(spark, tables.table_path(catalog, "daily_sales"), f"{tmp_path}/daily_sales.parquet")
    assert loaded.count() == tables.read_table(spark, str(tmp_path), "daily_sales").count() == 2


def test_an_earlier_report_stays_readable(spark, catalog):
    first = jobs.material_declaration_report(spark, catalog)
    second = jobs.material_declaration_report(spark, catalog)
    assert first.collect() == second.collect() != []
