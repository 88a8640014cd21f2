"""Longer reports: breaks, version histories, overdue inspections, nested documents.

Expected results are worked out by hand on a few rows made up for the tests;
where a DuckDB statement exists, the whole tables are compared with it too.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tablecraft.plans import attendance, broadcast, drives, libraries, orders, premises
from tests.compare import assert_matches_sql


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job, sql", [
    (drives.drive_smart_failure_signals, drives.DRIVE_SMART_FAILURE_SIGNALS_SQL),
    (broadcast.commercial_breaks, broadcast.COMMERCIAL_BREAKS_SQL),
    (orders.customer_order_documents, orders.CUSTOMER_ORDER_DOCUMENTS_SQL),
    (attendance.school_statistics_report, attendance.SCHOOL_STATISTICS_REPORT_SQL),
    (premises.premises_inspection_overdue, premises.PREMISES_INSPECTION_OVERDUE_SQL),
])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_matches_sql(job(spark, base), base, sql, rel=1e-6)


def test_breaks_run_on_into_later_days(spark):
    classes = spark.createDataFrame([(1, "COM "), (2, "NEW")], "ProgramClassID int, ProgramClassCD string")
    aired = [  # feed, day, sequence, class
        (7, 1, 1, 1), (7, 1, 2, 2), (7, 1, 4, 1), (7, 1, 6, 2), (7, 1, 7, 1), (7, 1, 8, 1),
        (7, 2, 1, 1), (7, 3, 1, 1), (7, 3, 2, None), (7, 5, 1, 1), (7, 6, 1, 2), (7, 7, 1, 1), (8, 7, 1, 1),
    ]
    logs = spark.createDataFrame(
        [(i, f, dt.date(2019, 1, d), s, c, None if i == 12 else "00:00:10.0000000", f"t{i}") for i, (f, d, s, c) in enumerate(aired)],
        "BroadcastLogID long, LogServiceID int, LogDate date, SequenceNO int, ProgramClassID int, Duration string, StartTime string")
    got = broadcast.commercial_breaks_of(logs.unionByName(logs.limit(3)), classes).orderBy("first_log_id")
    assert [(r.LogServiceID, r.first_log_id, r.StartTime, r["items"], r.duration_seconds) for r in got.collect()] == [
        (7, 0, "t0", 1, 10), (7, 2, "t2", 1, 10), (7, 4, "t4", 4, 40), (7, 9, "t9", 1, 10), (7, 11, "t11", 1, 10), (8, 12, "t12", 1, 0)]


def test_failure_signals_use_the_latest_day(spark):
    day = dt.date(2019, 1, 1), dt.date(2019, 1, 2)
    rows = [("a", day[1], 1, 5.0), ("a", day[0], 0, 0.0), ("b", day[0], 0, 1.0), ("b", day[1], 0, None), ("c", day[0], 0, 0.0), ("c", day[0], 0, 0.0)]
    got = drives.failure_signals(spark.createDataFrame(rows, "serial_number string, date date, failure int, x double"), ["x"])
    assert _rows(got) == [("x", 1, 1.0, 1, 0.0)]
    assert _rows(drives.failure_signals(got.sparkSession.createDataFrame([], "serial_number string, date date, failure int, x double"), ["x"])) == [("x", 0, None, 0, None)]


def test_weekly_hours_count_overlaps_once(spark):
    days = ["09:00-12:00 and 11:00-13:00", "closed", None, "17:00-09:00 25:00-26:00", "10:00-10:30,09:00-12:00", "08:00 - 09:00"]
    columns = ["Council_ID", "Name", *libraries.DAY_COLUMNS]
    table = spark.createDataFrame([("1", "a", *days), ("2", "b", *[None] * 6)], ", ".join(f"{c} string" for c in columns))
    assert _rows(libraries.weekly_hours(table)) == [("1", "a", 420, 2, 1), ("2", "b", 0, 0, 6)]
    assert spark.sql("SELECT open_minutes('09:00-17:00')").first()[0] == 480


def test_overdue_report_serves_other_sessions(spark):
    registry = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "HSISID long")
    seen = [(1, "20190430"), (1, "2019-08-31"), (2, "20190630"), (2, "20200101"), (3, "2019-06-31"), (4, "20190629")]
    inspections = spark.createDataFrame(seen, "business_id long, date string")
    got = premises.overdue_report(registry, inspections, dt.date(2019, 12, 30))
    expected = [(3, None, None, None), (4, dt.date(2019, 6, 29), dt.date(2019, 12, 29), 1)]
    assert _rows(got) == expected
    assert _rows(spark.newSession().sql("SELECT * FROM global_temp.overdue_premises")) == expected


def test_every_premises_row_is_published_or_quarantined(spark, sf001, odd, workdir):
    for base in (sf001, odd):
        out = f"{workdir}/{len(base)}"
        merged = premises.registry_merged(spark, base)
        checked = premises.registry_quality_check(spark, base, out)
        clean, held = (spark.read.parquet(f"{out}/{t}") for t in ("clean", "quarantine"))
        assert clean.columns == merged.columns and held.where("size(problems) = 0").count() == 0
        both = clean.unionByName(held.drop("problems"))
        assert both.exceptAll(merged).count() == 0 and merged.exceptAll(both).count() == 0
        assert checked.count() == merged.count()


def test_problems_of_premises(spark):
    rows = [("a", " 12345 ", 1.0, 1.0), ("b", "12345-6789", 0.0, 1.0), ("c", "1234", 1.0, None), ("c", "12345", 1.0, 1.0), (None, None, 1.0, 1.0), (None, "12345", 1.0, 1.0)]
    checked = premises.with_problems(spark.createDataFrame(rows, "id string, zip string, geoX double, geoY double"))
    assert sorted(r.problems for r in checked.collect()) == sorted([
        [], ["no_location"], ["bad_zip", "duplicate_id", "no_location"], ["duplicate_id"], ["bad_zip", "no_id"], ["no_id"]])
