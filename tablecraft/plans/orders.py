"""Order and line-item documents: statistics, flattening, embedded JSON, pairing, changes.

Works on the ``customer``, ``supplier``, ``orders`` and ``lineitem`` tables
and on documents derived from them (nested orders, JSON arrays held as text,
wide per-year tables).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from tablecraft.operators.nested import flatten_lines, nest_children, unpack_json_array
from tablecraft.operators.ranking import zip_by_position
from tablecraft.tables import read_table

ORDER_ELEMENT_SCHEMA = StructType([
    StructField("o_orderkey", LongType()), StructField("o_totalprice", DoubleType()),
    StructField("o_orderdate", TimestampNTZType()),
])

def line_statistics(lines: DataFrame) -> DataFrame:
    """Lines, whole quantity, total and mean price per return flag and line status."""
    return lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_quantity").cast("bigint")).alias("sum_quantity"),
        F.sum("l_extendedprice").alias("sum_price"),
        F.avg("l_extendedprice").alias("avg_price"),
    )


def flatten_order_documents(docs: DataFrame, header: str = "header", lines: str = "lines") -> DataFrame:
    """One flat row per order line from documents holding a header struct and a lines array."""
    return flatten_lines(docs, lines, [header])


def unpack_orders_json(customers: DataFrame, text_col: str = "orders_json",
                       keep: Sequence[str] = ("c_custkey", "c_name")) -> DataFrame:
    """Child order rows from a JSON array text column, each kept with its own customer."""
    return unpack_json_array(customers, text_col, ORDER_ELEMENT_SCHEMA, list(keep),
                             timestampNTZFormat="yyyy-MM-dd HH:mm:ss")


def pair_customers_suppliers(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The n-th customer (by key) beside the n-th supplier (by key), null-padded."""
    return zip_by_position(customers.select("c_custkey", "c_name"),
                           suppliers.select("s_suppkey", "s_name"),
                           ["c_custkey"], ["s_suppkey"], "pos")


def customer_documents(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per customer with an array of orders, each with an array of its lines.

    Customers without orders and orders without lines have empty arrays.
    """
    line, order = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"], ["o_orderkey", "o_orderdate", "o_totalprice"]
    filled = nest_children(orders.select("o_custkey", *order), lines, "o_orderkey", "l_orderkey", line, line, "lines", how="left")
    return nest_children(customers.select("c_custkey", "c_name"), filled, "c_custkey", "o_custkey",
                         [*order, "lines"], order, "orders", how="left")


# --- jobs over a folder of tables -------------------------------------------------


def order_line_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Line statistics per return flag and line status."""
    return line_statistics(read_table(spark, base, "lineitem"))


def customer_supplier_zip(spark: SparkSession, base: str) -> DataFrame:
    """The n-th customer beside the n-th supplier, by key order."""
    return pair_customers_suppliers(read_table(spark, base, "customer"), read_table(spark, base, "supplier"))


def customer_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """All customers with their orders and order lines."""
    return customer_documents(*(read_table(spark, base, t) for t in ("customer", "orders", "lineitem")))


ORDER_LINE_STATISTICS_SQL = """
SELECT l_returnflag, l_linestatus, COUNT(*) AS lines, CAST(SUM(CAST(l_quantity AS BIGINT)) AS BIGINT) AS sum_quantity,
       SUM(l_extendedprice) AS sum_price, AVG(l_extendedprice) AS avg_price
FROM lineitem GROUP BY 1, 2
"""

CUSTOMER_SUPPLIER_ZIP_SQL = """
WITH c AS (SELECT ROW_NUMBER() OVER (ORDER BY c_custkey) AS pos, c_custkey, c_name FROM customer),
     s AS (SELECT ROW_NUMBER() OVER (ORDER BY s_suppkey) AS pos, s_suppkey, s_name FROM supplier)
SELECT COALESCE(c.pos, s.pos) AS pos, c.c_custkey, c.c_name, s.s_suppkey, s.s_name
FROM c FULL OUTER JOIN s ON c.pos = s.pos
"""

CUSTOMER_ORDER_DOCUMENTS_SQL = """
WITH l AS (
  SELECT l_orderkey, list(x ORDER BY x.l_linenumber NULLS FIRST, x.l_partkey NULLS FIRST, x.l_quantity NULLS FIRST,
                                     x.l_extendedprice NULLS FIRST) AS lines
  FROM (SELECT l_orderkey, {l_linenumber: l_linenumber, l_partkey: l_partkey, l_quantity: l_quantity,
                            l_extendedprice: l_extendedprice} AS x FROM lineitem) GROUP BY l_orderkey),
o AS (
  SELECT o_custkey, list({o_orderkey: o_orderkey, o_orderdate: o_orderdate, o_totalprice: o_totalprice,
                          lines: COALESCE(lines, [])} ORDER BY o_orderkey) AS orders
  FROM orders LEFT JOIN l ON l_orderkey = o_orderkey GROUP BY o_custkey)
SELECT c_custkey, c_name, COALESCE(orders, []) AS orders FROM customer LEFT JOIN o ON o_custkey = c_custkey
"""
