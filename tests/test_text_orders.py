"""Library hours, corpus, order and event jobs against SQL, plus made-up edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.json import parse_inferred
from tablecraft.operators.metrics import period_change
from tablecraft.plans import corpus, events, libraries, orders
from tests.compare import assert_matches_sql

CASES = [
    (libraries.library_open_at, libraries.LIBRARY_OPEN_AT_SQL, False),
    (corpus.word_frequency, corpus.WORD_FREQUENCY_SQL, True),
    (orders.order_line_statistics, orders.ORDER_LINE_STATISTICS_SQL, False),
    (orders.customer_supplier_zip, orders.CUSTOMER_SUPPLIER_ZIP_SQL, False),
    (events.event_props_inferred, events.EVENT_PROPS_INFERRED_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql, ordered):
    for base in (sf001, odd):
        assert_matches_sql(job(spark, base), base, sql, ordered=ordered, rel=1e-6)


def test_words_from_made_up_text(spark):
    docs = spark.createDataFrame([("It's well-known (see) café 42",), (None,), ("a  b\nc",)], "text string")
    got = {r.word: r["count"] for r in corpus.word_counts(docs).collect()}
    assert got == {"it's": 1, "well": 1, "caf": 1, "a": 1, "b": 1}


def test_open_at_edges(spark):
    # The records below are made up for this test.
    libs = spark.createDataFrame(
        [("L1", "One", "09:00-12:00 and 14:00-17:00", None, "CLOSED ", None, None, "17:00-09:00")],
        "Council_ID string, Name string, Opening_Hours_Monday string, Opening_Hours_Tuesday string, "
        "Opening_Hours_Wednesday string, Opening_Hours_Thursday string, Opening_Hours_Friday string, "
        "Opening_Hours_Saturday string",
    )
    probes = ["2019-03-04 12:00:59", "2019-03-04 12:01:00", "2019-03-04 15:00:00",
              "2019-03-05 10:00:00", "2019-03-06 10:00:00", "2019-03-09 20:00:00", "2019-03-10 10:00:00"]
    got = [r.opened for r in libraries.open_at(libs, probes).orderBy("probe").collect()]
    assert got == [True, False, True, None, False, False, False]
    first = [r.opened for r in libraries.open_at(libs, probes[:3], first_only=True).orderBy("probe").collect()]
    assert first == [True, False, False]


def test_inferred_json_types(spark):
    # The records below are made up for this test.
    rows = spark.createDataFrame(
        [(1, '{"a": 1, "b": 1}'), (2, '{"a": 2.5, "c": "x"}'), (3, '[1]'), (4, 'bad'), (5, None),
         (6, '{"b": "y"}')], "event_id long, props string")
    out = parse_inferred(rows, "props", ["event_id"])
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("event_id", "bigint"), ("a", "double"), ("b", "string"), ("c", "string")]
    got = {r.event_id: tuple(r)[1:] for r in out.collect()}
    assert got[1] == (1.0, "1", None) and got[3] == (None, None, None) and got[6] == (None, "y", None)


def test_period_change_groups(spark):
    wide = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.099999), ("c", 1.0, 1.1), (None, 1.0, 0.0)],
                                 "label string, y1 double, y2 double")
    got = {(r.group, r.label): (r.rank, r.change) for r in period_change(wide, "label", "y1", "y2").collect()}
    assert got == {("decliner", "a"): (1, 0), ("gainer", "c"): (1, 100000)}


def test_unpack_orders_json_keeps_parents(spark):
    # The records below are made up for this test.
    df = spark.createDataFrame(
        [(1, "a", '[{"o_orderkey": 10, "o_totalprice": 1.5, "o_orderdate": "2020-01-02 03:04:05"},'
                  ' {"o_orderkey": 11, "o_totalprice": 2.0, "o_orderdate": "2020-01-03 00:00:00"}]'),
         (2, "b", "[]"), (3, "c", '[{"o_orderkey": 12, "o_totalprice": 3.0, "o_orderdate": null}]')],
        "c_custkey long, c_name string, orders_json string")
    rows = sorted((r.c_custkey, r.o_orderkey) for r in orders.unpack_orders_json(df).collect())
    assert rows == [(1, 10), (1, 11), (2, None), (3, 12)]
    ts = orders.unpack_orders_json(df).where(F.col("o_orderkey") == 10).first().o_orderdate
    assert str(ts) == "2020-01-02 03:04:05"


def test_word_counts_match_token_by_token(spark, sf001, odd):
    for base in (sf001, odd):
        docs = spark.read.parquet(f"{base}/documents.parquet")
        fast = corpus.word_counts(docs)
        slow = corpus.word_counts_by_token(docs)
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
    made_up = spark.createDataFrame([("  Two  spaces\nnewline 'quoted' ÉTÉ été x-y",)], "text string")
    assert sorted(map(tuple, corpus.word_counts(made_up).collect())) == sorted(
        map(tuple, corpus.word_counts_by_token(made_up).collect()))


def test_open_at_in_sql_equals_dataframe_form(spark, sf001, odd):
    for base in (sf001, odd):
        libs = spark.read.parquet(f"{base}/library_hours.parquet")
        sql_rows = libraries.open_at_sql(spark, libs).collect()
        df_rows = libraries.open_at(libs).collect()
        key = lambda r: (r.Council_ID, r.probe)
        assert sorted(map(tuple, sql_rows), key=repr) == sorted(map(tuple, df_rows), key=repr)
        assert len(sql_rows) == 5 * libs.count() and len({key(r) for r in sql_rows}) == len(sql_rows)


def test_period_change_threshold_edges(spark):
    # The rows below are made up for this test.
    wide = spark.createDataFrame([("p", 1.0, 1.0), ("q", 1.0, 1.999999), ("r", 1.0, 2.0)],
                                 "label string, y1 double, y2 double")
    got = {(r.group, r.label) for r in period_change(wide, "label", "y1", "y2", min_gain=999_999).collect()}
    assert got == {("decliner", "p"), ("gainer", "r")}


def test_month_shift_clamps_to_month_end(spark):
    from tablecraft.plans.premises import next_due

    df = spark.createDataFrame([(1, "20240131"), (2, "20230228"), (3, "20190831")], "business_id long, date string")
    got = {r.business_id: str(r.next_due) for r in next_due(df, months=1).collect()}
    assert got == {1: "2024-02-29", 2: "2023-03-28", 3: "2019-09-30"}
