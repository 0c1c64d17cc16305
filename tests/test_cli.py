"""The command line lists every job and runs one."""

import os
import subprocess
import sys

from contrail.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert "route_scorecard" in names and "write_star_snapshot" in names
    assert all(fn.__doc__ for fn in names.values())


def test_run_prints_rows(data_root):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "contrail", "run", "route_popularity", "--tables", os.path.join(data_root, "sf0.001"), "--show", "3"],
        cwd=root, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"},
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "route_rank" in out.stdout


def test_run_takes_job_arguments(spark, data_root, capfd):
    tables = os.path.join(data_root, "sf0.001")
    assert main(["run", "dashboard_for_selection", "--tables", tables, "--set", "origin=JFK", "--set", "month=2", "--show", "5"]) == 0
    assert "kpi_cancelled" in capfd.readouterr().out
