"""Relational databases over JDBC: parallel reads, pushed-down queries, batched writes.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here embeds credentials.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
               *, partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, optionally as ``partitions`` parallel range queries.

    With a partition column Spark issues one query per stride between
    ``lower`` and ``upper``; the first slice also takes values below
    ``lower`` and nulls, the last values above ``upper``, so every row is
    read exactly once whatever the bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None or partitions is None:
            raise ValueError("a partitioned read needs lower, upper and partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database and read only its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                *, mode: str = "overwrite", batch_size: int = 10_000, partitions: int | None = None,
                truncate: bool = True) -> None:
    """Replace (or append to) a database table with batched inserts from parallel tasks.

    ``partitions`` caps the number of concurrent connections.  With
    ``truncate`` an overwrite empties the existing table instead of
    dropping it, so its definition and grants survive.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", truncate))
    if partitions is not None:
        writer = writer.option("numPartitions", partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
