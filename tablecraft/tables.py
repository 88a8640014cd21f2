"""Access to named Parquet tables and to the session's shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names for this session.

    On a cluster that setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a folder of its own,
    which is then also registered as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", None) or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tablecraft-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` writes to the shared folder.

    A session started with ``spark.checkpoint.dir`` already uses it; a local
    session without it gets one from :func:`checkpoint_root`.
    """
    checkpoint_root(spark)


def kept(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet into the shared work folder and read again.

    For tables that several later steps read: a lost executor then costs no work that led to them.
    """
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
