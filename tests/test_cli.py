"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from fleetscope.__main__ import available_jobs, main
from tests.conftest import data_root


def test_list_and_run(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "activity_top_report" in listed and len(available_jobs()) > 100
    out = str(tmp_path / "top")
    assert main(["activity_top_report", f"{data_root()}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 20
    assert main(["no_such_job", "x", "y"]) == 2
