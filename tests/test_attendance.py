"""Attendance jobs against their SQL statements, plus made-up edge cases."""

from __future__ import annotations

import math

import pytest

from tablecraft.plans import attendance as at
from tests.compare import assert_matches_sql

CASES = [
    (at.attendance_unified, at.ATTENDANCE_UNIFIED_SQL),
    (at.attendance_means_by_school_year, at.ATTENDANCE_MEANS_BY_SCHOOL_YEAR_SQL),
    (at.enrollment_per_year, at.ENROLLMENT_PER_YEAR_SQL),
    (at.enrollment_gap_to_peak, at.ENROLLMENT_GAP_TO_PEAK_SQL),
    (at.peak_enrollment_year, at.PEAK_ENROLLMENT_YEAR_SQL),
    (at.attendance_extremes_by_school_year, at.ATTENDANCE_EXTREMES_BY_SCHOOL_YEAR_SQL),
    (at.absenteeism_by_school, at.ABSENTEEISM_BY_SCHOOL_SQL),
    (at.absenteeism_extremes, at.ABSENTEEISM_EXTREMES_SQL),
    (at.distinct_schools, at.DISTINCT_SCHOOLS_SQL),
    (at.attendance_years_compared, at.ATTENDANCE_YEARS_COMPARED_SQL),
    (at.attendance_udf_total, at.ATTENDANCE_UDF_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_matches_sql(job(spark, base), base, sql)


def test_sample_is_repeatable_and_near_half(spark, sf001):
    a = at.attendance_sample_half(spark, sf001, seed=7)
    b = at.attendance_sample_half(spark, sf001, seed=7)
    full = at.attendance_unified(spark, sf001)
    n = full.count()
    got = a.count()
    assert abs(got - n / 2) <= 3 * math.sqrt(n) + 1
    assert a.exceptAll(b.repartition(5)).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(full).count() == 0
    other = at.attendance_sample_half(spark, sf001, seed=8)
    assert other.exceptAll(a).count() > 0


def test_absenteeism_excludes_exactly_ten(spark):
    # The records below are made up for this test.
    raw = spark.createDataFrame(
        [("s10", "20100101", "20102011", 10, 9, 1, 0), ("s11", "20100101", "20102011", 11, 9, 2, 0)],
        "schoolId string, date string, schoolYear string, enrolled int, present int, absent int, released int",
    )
    assert [r.schoolId for r in at.absenteeism(raw).collect()] == ["s11"]


def test_layout_dates(spark):
    # The records below are made up for this test.
    raw = spark.createDataFrame(
        [("a", "02/09/2016", "20152016"), ("b", "20161301", "20162017"), ("c", "20190301", None),
         ("d", "03/01/2011", "20102011"), ("e", "12/31/2017", "20172018")],
        "schoolId string, date string, schoolYear string",
    ).selectExpr("*", "1 AS enrolled", "1 AS present", "0 AS absent", "0 AS released")
    out = {r.schoolId: (str(r.date) if r.date else None, r.schoolYear)
           for r in at.unify_layouts({lay.name: raw for lay in at.LAYOUTS}).collect()}
    assert out == {"a": ("2016-02-09", 2015), "b": (None, 2016), "c": ("2019-03-01", 2018),
                   "d": (None, 2010), "e": ("2017-12-31", 2017)}


def test_layout_file_sets_are_read_and_appended(spark, workdir):
    # The records below are made up for this test.
    import os

    files = {
        "compact-dates": "schoolId,date,schoolYear,enrolled,present,absent,released\nA,20100105,20092010,10,8,2,0\n",
        "slash-dates": "schoolId,date,schoolYear,enrolled,present,absent,released\nA,01/05/2016,20152016,11,9,,0\n"
                       "B,13/01/2016,20152016,5,5,0,0\n",
        "newest": "schoolId,date,enrolled,present,absent,released\nA,20190105,12,10,2,0\n",
    }
    globs = {}
    for name, body in files.items():
        folder = os.path.join(workdir, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as fh:
            fh.write(body)
        globs[name] = os.path.join(folder, "*.csv")
    out = at.load_attendance_files(spark, globs)
    assert out.columns == ["schoolId", "date", "schoolYear", "enrolled", "present", "absent", "released"]
    got = sorted((r.schoolId, str(r.date) if r.date else None, r.schoolYear, r.absent) for r in out.collect())
    assert got == [("A", "2010-01-05", 2009, 2), ("A", "2016-01-05", 2015, None), ("A", "2019-01-05", 2018, 2),
                   ("B", None, 2015, 0)]


def test_dates_that_only_look_like_dates_become_null(spark):
    # The rows below are made up for this test.
    rows = [("s", d, y, 1, 1, 0, 0) for d, y in (("20190301", "20182019"), ("+120190301", "20182019"), ("2019031", "20182019"), ("20191301", "20182019"),
                                                 ("03/01/2016", "20152016"), ("3/1/2016", "20152016"), ("+2019301", None))]
    table = spark.createDataFrame(rows, "schoolId string, date string, schoolYear string, enrolled int, present int, absent int, released int")
    unified = at.unify_layouts({layout.name: table for layout in at.LAYOUTS})
    assert sorted(str(r.date) for r in unified.where("date is not null").collect()) == ["2016-03-01", "2019-03-01"]
