"""The command-line runner."""

from __future__ import annotations

import tempfile

from cartlake.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "revenue_per_visitor" in listed and "raw_to_lake" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="cartlake-cli-") + "/daily_traffic"
    assert main(["daily_traffic", sf001, out]) == 0
    assert spark.read.parquet(out).columns == ["day", "traffic"]
