"""The command line lists every query and runs one."""

import os

from padrino.__main__ import main
from padrino.plans.catalog import CATALOG


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in CATALOG)


def test_run_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "terms")
    assert main(["run", "current_terms", "--base-dir", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == CATALOG["current_terms"](spark, os.path.join(data_root, "sf0.001")).count()
