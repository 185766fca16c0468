"""Each job against its DuckDB statement on the small catalogs."""

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from conftest import data_dir
from matwise.plans import jobs, reference_sql

CATALOGS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=CATALOGS)
def catalog(request):
    root = data_dir(request.param)
    return root, duck_connection(root)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_statement(spark, catalog, name):
    root, con = catalog
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(con, reference_sql.QUERIES[name])
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)


def test_ordered_outputs_keep_order(spark):
    root = data_dir("sf0.001")
    rows = jobs.ordered_material_share(spark, root).collect()
    keys = [(r["mcc_1_name"], r["bss_2_name"], -r["Material_Share_Percentage"], r["Material"]) for r in rows]
    assert keys == sorted(keys)
    listing = [r["article_id"] for r in jobs.sales_listing(spark, root).collect()]
    assert listing == sorted(listing)
