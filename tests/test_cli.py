"""The command-line runner writes a job's result."""

import pytest

from conftest import data_dir
from matwise.__main__ import job_names, main


def test_cli_writes_job_result(spark, tmp_path):
    assert "material_declaration_report" in job_names()
    out = str(tmp_path / "totals")
    main(["material_declaration_totals", data_dir("sf0.001"), out, "--countries", "NL", "BE"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["total_weight"] is not None
    with pytest.raises(Exception):
        main(["material_declaration_totals", data_dir("sf0.001"), out])
    main(["material_declaration_totals", data_dir("sf0.001"), out, "--replace"])
    assert spark.read.parquet(out).count() == 1
