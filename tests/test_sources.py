"""Readers and writers on small made-up files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tablecraft.sources import files
from tablecraft.sources.files import read_delimited


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_declared_schema_narrower_than_file_with_dates(spark, workdir):
    _write(f"{workdir}/a/part.csv", b"id;name;day;extra\n1;x;20190102;zz\n2;y;2019-13-01;\nbad;z;20190103;q\n")
    df = read_delimited(spark, f"{workdir}/a", "id int, name string, day date", sep=";",
                        date_format="yyyyMMdd")
    got = [(r.id, r.name, str(r.day) if r.day else None) for r in df.orderBy("name").collect()]
    assert got == [(1, "x", "2019-01-02"), (2, "y", None), (None, "z", "2019-01-03")]


def test_glob_reads_only_matching_files(spark, workdir):
    for name in ("2019-01-01.csv", "2019-01-02.csv", "2019-02-01.csv"):
        _write(f"{workdir}/g/{name}", f"d,n\n{name[:10]},1\n".encode())
    df = read_delimited(spark, f"{workdir}/g/2019-01-*.csv", "d date, n int")
    assert sorted(str(r.d) for r in df.collect()) == ["2019-01-01", "2019-01-02"]


def test_multiline_json_and_declared_timestamps(spark, workdir):
    _write(f"{workdir}/j/doc.json", b'[{"a": 1, "t": "2019-01-02 03:04:05",\n "n": {"b": "x"}},\n {"a": 2}]')
    df = files.read_json(spark, f"{workdir}/j", "a int, t timestamp, n struct<b:string>", multiline=True,
                         timestamp_format="yyyy-MM-dd HH:mm:ss", time_zone="UTC")
    rows = sorted(df.collect(), key=lambda r: r.a)
    assert rows[0].n.b == "x" and rows[1].t is None
    assert df.select(F.unix_timestamp("t")).where(F.col("a") == 1).first()[0] == 1546398245


def test_text_lines_end_at_lf_cr_and_crlf(spark, workdir):
    _write(f"{workdir}/t/a.txt", b"one\r\ntwo\rthree\n\nfour")
    assert [r.value for r in files.read_text_lines(spark, f"{workdir}/t").collect()] == [
        "one", "two", "three", "", "four"]


def test_xml_keeps_spaces_and_skips_missing_children(spark, workdir):
    # The records below are made up for this test.
    _write(f"{workdir}/x/a.xml", "<rows><premise><ID>1</ID><NAME>Café </NAME></premise>"
                                  "<premise><ID>2</ID></premise></rows>".encode())
    df = files.read_xml(spark, f"{workdir}/x", "premise", "ID long, NAME string")
    assert sorted(map(tuple, df.collect()), key=repr) == [(1, "Café "), (2, None)]


def test_orc_and_avro_round_trips(spark, workdir):
    df = spark.createDataFrame([(1, "é", None), (1, "é", None), (2, None, 2.5)], "k long, s string, d double")
    df.write.orc(f"{workdir}/o")
    files.write_avro(df, f"{workdir}/v")
    for back in (files.read_orc(spark, f"{workdir}/o"), files.read_avro(spark, f"{workdir}/v")):
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_star_quoted_semicolon_dialect_with_multiline_records(spark, workdir):
    _write(f"{workdir}/s/a.csv", b"id;txt\n1;*a;b*\n2;*two\nlines*\n3;plain\n")
    df = read_delimited(spark, f"{workdir}/s", "id int, txt string", sep=";", quote="*", escape="*",
                        multiline=True)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "a;b"), (2, "two\nlines"), (3, "plain")]
