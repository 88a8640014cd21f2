"""The command-line runner and the database helpers that need no database."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from tablecraft.__main__ import table_jobs
from tablecraft.sources import jdbc

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_job_listing_finds_table_jobs():
    jobs = table_jobs()
    assert "broadcast.commercial_share_by_channel" in jobs
    assert "drives.drive_failure_rate" in jobs
    assert not any(name.split(".")[1].startswith("_") for name in jobs)


def test_runner_writes_a_job_result(sf0001, workdir):
    out = os.path.join(workdir, "out")
    env = dict(os.environ, PYTHONPATH=REPO,
               PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    subprocess.run([sys.executable, "-m", "tablecraft", "drives.drive_failure_counts_all_models", sf0001, out],
                   check=True, env=env, capture_output=True, timeout=300)
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_partitioned_read_needs_all_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_table(spark, "jdbc:none://x", "t", partition_column="k", lower=0)


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)


def test_work_folder_comes_from_the_session_and_never_local_on_a_cluster():
    from tablecraft.tables import checkpoint_root, fresh_folder

    shared = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/", "spark.master": "yarn"})
    assert checkpoint_root(shared) == "hdfs://nn/shared/ckpt"
    assert fresh_folder(shared, "x").startswith("hdfs://nn/shared/ckpt/x-")
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session({"spark.master": "yarn"}))
