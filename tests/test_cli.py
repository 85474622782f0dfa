"""The command-line entry point lists jobs and runs one, writing its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args, timeout=600):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "textsieve", *args], capture_output=True, text=True, timeout=timeout, env=env, cwd=REPO)


def test_list_names_jobs():
    out = _run("--list")
    assert out.returncode == 0
    assert "train_and_evaluate" in out.stdout.split()


def test_runs_a_job_to_parquet(tmp_path):
    target = tmp_path / "distribution"
    out = _run("class_distribution", data_dir("sf0.001"), "--output", str(target))
    assert out.returncode == 0, out.stderr[-2000:]
    table = pq.read_table(str(target)).to_pydict()
    assert sorted(table["label"]) == [0, 1] and sum(table["count"]) > 0
