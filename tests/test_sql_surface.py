"""SQL-callable functions and table utilities."""

from __future__ import annotations

from pyspark.sql import functions as F
from tablecraft.plans import attendance


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_udf_callable_from_sql(spark, sf001):
    attendance.register_udfs(spark)
    raw = spark.read.parquet(f"{sf001}/school_attendance.parquet")
    via_sql = spark.sql("SELECT schoolId, date, enrolled, add_counts(present, absent, released) AS accounted "
                        "FROM {raw}", raw=raw)
    assert _rows(via_sql) == _rows(attendance.accounted_pupils(raw))
    native = raw.select("schoolId", "date", "enrolled",
                        (F.col("present") + F.col("absent") + F.col("released")).alias("accounted"))
    assert _rows(via_sql) == _rows(native)


def test_partitions_follow_the_shuffle():
    from tablecraft.tuning import cluster_settings, streaming_settings

    cluster = {"executors": 1000, "cores_per_executor": 8, "executor_memory_gb": 32}
    assert cluster_settings(**cluster)["spark.sql.shuffle.partitions"] == "24000"
    large = cluster_settings(**cluster, shuffle_bytes=10 * 1024 ** 4)
    assert int(large["spark.sql.shuffle.partitions"]) == 10 * 1024 ** 4 // (256 * 1024 ** 2)
    assert large["spark.sql.autoBroadcastJoinThreshold"] == "10m"
    assert streaming_settings(64)["spark.sql.shuffle.partitions"] == "64"


def test_string_udf_equals_native_concat(spark, sf001):
    from tablecraft.functions.udfs import join_words, register

    register(spark)
    parts = spark.read.parquet(f"{sf001}/registry_flat.parquet").select("NAME", "CITY")
    parts = parts.unionByName(spark.createDataFrame([(None, "x"), ("y", None)], "NAME string, CITY string"))
    via_udf = parts.select(join_words("NAME", "CITY").alias("j"))
    native = parts.select(F.concat("NAME", F.lit(" "), "CITY").alias("j"))
    assert _rows(via_udf) == _rows(native)
    assert _rows(spark.sql("SELECT join_words(NAME, CITY) AS j FROM {p}", p=parts)) == _rows(native)
