"""Typed, vectorised user functions (pandas UDFs over Arrow batches).

Built-in column functions stay in the JVM and are preferred; these exist
for logic that is asked for as a user function and for calling from SQL.
Each function null-propagates: a null argument gives a null result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


@F.pandas_udf(IntegerType())
def add_counts(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    """Sum of three integer counts as int; null when any is null or the sum overflows."""
    total = a.astype("Int64") + b.astype("Int64") + c.astype("Int64")
    return total.where(total.between(INT32_MIN, INT32_MAX)).astype("Int32")


@F.pandas_udf(StringType())
def join_words(a: pd.Series, b: pd.Series) -> pd.Series:
    """Two texts joined by one space; null when either is null."""
    joined = a.astype("string") + " " + b.astype("string")
    return joined.astype(object).where(joined.notna(), None)


def register(spark: SparkSession) -> None:
    """Register the functions under their names for use in SQL."""
    spark.udf.register("add_counts", add_counts)
    spark.udf.register("join_words", join_words)
