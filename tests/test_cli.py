"""The command-line runner lists and runs jobs."""

import os

from playlake.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 59
    assert any(line.startswith("top_countries:") for line in listed)


def test_runs_a_job_and_writes_it(spark, tmp_path, capsys):
    out = str(tmp_path / "top")
    assert main(["top_countries", os.path.join(data_dir(), "sf0.001"), "--out", out, "--show", "3"]) == 0
    assert spark.read.parquet(out).count() == 10
    assert "completed_sessions_per_country" in capsys.readouterr().out
