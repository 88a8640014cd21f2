"""Results worked out by hand on a few rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablecraft.functions import json as json_functions
from tablecraft.plans import attendance

SCHOOL = "schoolId string, schoolYear string, enrolled int, present int, absent int"


def test_both_layouts_of_a_year_are_compared(spark):
    raw = spark.createDataFrame([("a", None, 20, 0, 0), ("a", "20182019", 10, 0, 0), ("b", "20182019", 7, 0, 0),
                                 ("b", "20102011", 5, 0, 0), ("c", "20112012", 9, 0, 0)], SCHOOL)
    got = attendance.years_compared(raw, 2018, 2010).collect()
    assert sorted(map(tuple, got)) == [("a", 15.0, None), ("b", 7.0, 5.0)]


def test_means_that_add_up_to_a_whole_pupil(spark):
    raw = spark.createDataFrame([(f"s{i}", "20102011", int(k == 0), 0, 0) for i in range(10) for k in range(10)], SCHOOL)
    assert attendance.enrollment_by_year(raw).collect()[0].enrolled == 1


def test_inferred_types_hold_every_value(spark):
    texts = ['{"a": 9007199254740993, "b": 1, "c": null, "d": 3}', '{"a": 0.5, "b": 0.5, "c": null, "d": 4}']
    rows = spark.createDataFrame([(t,) for t in texts], "props string")
    fields = json_functions.infer_object_fields(rows, "props")
    assert fields == [("a", "string"), ("b", "double"), ("c", "bigint"), ("d", "bigint")]
    first = rows.where(F.col("props").contains("900")).select(*json_functions.extract_fields("props", fields)).first()
    assert first.a == "9007199254740993"
