"""The failure forecast: which drives it lists, what it learns from, and how well it ranks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablecraft.plans import drives
from tablecraft.tables import read_table

AS_OF = date(2019, 3, 1)
LAYOUT = "serial_number string, date date, failure int, smart_5_raw double, smart_187_raw double, smart_197_raw double, smart_198_raw double"


def reports(serial, first, last, failed=False, step=0.0):
    """Daily made-up reports of one drive, whose reallocated sectors grow by ``step`` a day."""
    n = (last - first).days
    return [(serial, first + timedelta(k), int(failed and k == n), step * k, None, 0.0, None) for k in range(n + 1)]


def test_lists_running_drives_only(spark):
    start, end = date(2019, 1, 1), AS_OF - timedelta(1)
    rows = (reports("sound", start, end) * 2 + reports("failed before", start, end, failed=True) + reports("silent", start, AS_OF - timedelta(8))
            + reports("just in time", start, AS_OF - timedelta(7)) + reports("new", AS_OF, AS_OF + timedelta(9))
            + [("no counters", end, 0, None, None, None, None)])
    risk = {r.serial_number: r.risk for r in drives.failure_forecast(spark.createDataFrame(rows, LAYOUT), AS_OF).collect()}
    assert set(risk) == {"sound", "just in time", "no counters"}
    assert all(0 <= r <= 1 for r in risk.values())
    assert drives.failure_forecast(spark.createDataFrame([], LAYOUT), AS_OF).count() == 0


def test_ranks_by_counters_before_any_failure_and_ignores_later_rows(spark):
    rows = [r for k in range(30) for r in reports(f"d{k:02}", date(2019, 1, 1), AS_OF - timedelta(1), step=float(k % 2 * 9))]
    later = [r for k in range(30) for r in reports(f"d{k:02}", AS_OF, AS_OF + timedelta(5), failed=k % 2 == 0)]

    def forecast(given):
        return {r.serial_number: round(r.risk, 9) for r in drives.failure_forecast(spark.createDataFrame(given, LAYOUT), AS_OF).collect()}

    risk = forecast(rows)
    assert min(risk[f"d{k:02}"] for k in range(1, 30, 2)) > max(risk[f"d{k:02}"] for k in range(0, 30, 2))
    assert forecast(rows + later) == risk


def test_forecasts_in_a_session_that_observed_a_metric(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = reports("sound", date(2019, 1, 1), AS_OF - timedelta(1))
    assert len(drives.failure_forecast(spark.createDataFrame(rows, LAYOUT), AS_OF).collect()) == 1


def test_risks_need_no_model_in_tasks(spark):
    rows = reports("sound", date(2019, 1, 1), AS_OF - timedelta(1))
    plan = drives.failure_forecast(spark.createDataFrame(rows, LAYOUT), AS_OF)._jdf.queryExecution().toString()
    assert "exp(" in plan.lower() and "udf" not in plan.lower()


def test_failing_drives_rank_above_others(spark, data_root):
    base = f"{data_root}/sf0.1"
    fails = read_table(spark, base, "drive_days").where("failure = 1").where(
        F.col("date").between(AS_OF, AS_OF + timedelta(29))).select("serial_number").distinct()
    risk = drives.drive_failure_forecast(spark, base).toPandas().set_index("serial_number").risk
    failing = risk[risk.index.isin([r.serial_number for r in fails.collect()])]
    others = risk.drop(failing.index)
    assert len(failing) >= 20
    right = sum((others < r).sum() + (others == r).sum() / 2 for r in failing)
    assert right / (len(failing) * len(others)) > 0.95
