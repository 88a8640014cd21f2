"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecraft.tables import fresh_folder


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet and read again, for tables that later steps read more than once.

    A lost executor then costs no work that led to them, and they take a fraction
    of a checkpoint's space.
    """
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
