"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tidewater.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "funnel_by_product" in out and "knn_join" in out
    assert len(available_jobs()) >= 90


def test_runs_a_job_and_writes_parquet(spark, tmp_path):
    target = os.path.join(str(tmp_path), "funnel")
    assert main(["sales_funnel", os.path.join(data_root(), "sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).count() == 1
