"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A Column from a Column or a column name."""
    return value if isinstance(value, Column) else F.col(quote(value))


def as_value(value) -> Column:
    """A Column from a Column, or a literal from a Python value."""
    return value if isinstance(value, Column) else F.lit(value)


def quote(name: str) -> str:
    """Back-quote a column name so dots, spaces and accents are taken literally."""
    return "`" + name.replace("`", "``") + "`"
