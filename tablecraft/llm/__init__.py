"""Operators that prepare and judge text, page and vector collections for model training.

Each module holds one operator with its general interface and one job over a
folder of Parquet tables, ``job(spark, folder)``.  Nothing outside this package
imports it.
"""
