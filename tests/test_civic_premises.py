"""Civic-event and premises jobs against their SQL statements, plus made-up edge cases."""

from __future__ import annotations

import pytest
from tablecraft.operators.nested import flatten_all
from tablecraft.plans import premises


def test_flatten_rejects_name_clash(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_all(df)


def test_flatten_keeps_parent_of_empty_array(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, [7, 8])], "k int, xs array<int>")
    assert sorted(tuple(r) for r in flatten_all(df).collect()) == [(1, None), (2, None), (3, 7), (3, 8)]


def test_first_inspection_ignores_arrival_order(spark):
    # The records below are made up for this test.
    rows = [(1, 90, "20190301", "Routine"), (1, None, "2019-01-05", "Complaint"), (1, 80, "bad", "Routine"),
            (2, None, "20180101", "B"), (2, 70, "20180101", "A")]
    df = spark.createDataFrame(rows, "business_id long, score int, date string, type string")
    for parts in (1, 3):
        got = {r.business_id: (str(r.inspection_date), r.type, r.date)
               for r in premises.first_inspections(df.repartition(parts)).collect()}
        assert got == {1: ("2019-01-05", "Complaint", "2019-01-05"), 2: ("2018-01-01", "A", "20180101")}


def test_delivered_registry_files_merge(spark, workdir):
    # The records below are made up for this test.
    import os

    os.makedirs(f"{workdir}/flat")
    os.makedirs(f"{workdir}/nested")
    with open(f"{workdir}/flat/a.csv", "w", encoding="utf-8") as fh:
        fh.write("OBJECTID,HSISID,NAME,ADDRESS1,ADDRESS2,CITY,STATE,POSTALCODE,PHONENUMBER,RESTAURANTOPENDATE,"
                 "FACILITYTYPE,PERMITID,X,Y,GEOCODESTATUS\n"
                 '1,4001,"Café, Deli ",1 Main St,,RALEIGH ,NC,27601,,2010-05-06T00:00:00.000Z,Restaurant,9,'
                 "-78.6,35.7,M\n")
    with open(f"{workdir}/nested/b.json", "w", encoding="utf-8") as fh:
        fh.write('{"datasetid": "d", "recordid": "r1", "record_timestamp": "t", '
                 '"fields": {"id": "X9", "premise_name": "Noodle", "premise_state": "NC", '
                 '"opening_date": "2011-02-03", "type_description": "6 - Limited - Food Service", '
                 '"geolocation": [35.9, -79.0]}, "geometry": {"coordinates": [-79.0, 35.9], "type": "Point"}}\n')
    out = premises.load_delivered_registries(spark, f"{workdir}/flat", f"{workdir}/nested")
    rows = {r.county: r for r in out.collect()}
    assert rows["Alder"].name == "Café, Deli " and rows["Alder"].id == "NC_Alder_4001"
    assert str(rows["Alder"].dateStart) == "2010-05-06" and rows["Alder"].address2 is None
    assert rows["Brook"].type == "Limited" and (rows["Brook"].geoX, rows["Brook"].geoY) == (-79.0, 35.9)
    assert rows["Brook"].id == "NC_Brook_X9" and str(rows["Brook"].dateStart) == "2011-02-03"


def test_inspections_from_csv(spark, workdir):
    # The records below are made up for this test.
    import os

    os.makedirs(f"{workdir}/i")
    with open(f"{workdir}/i/a.csv", "w") as fh:
        fh.write("business_id,score,date,type\n4000000129,,20140919,Reinspection\n4000000129,96,2014-12-05,Routine\n")
    df = premises.read_inspections_csv(spark, f"{workdir}/i")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "int", "string", "string"]
    due = {r.date: (r.inspection_date, r.next_due) for r in premises.next_due(df).collect()}
    assert str(due["20140919"][1]) == "2015-03-19" and due["2014-12-05"] == (None, None)
