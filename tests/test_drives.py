"""Drive-health jobs against their SQL statements, plus made-up edge cases."""

from __future__ import annotations

import pytest

from tablecraft.plans import drives
from tests.compare import assert_matches_sql

CASES = [
    (drives.drive_failed_serials, drives.DRIVE_FAILED_SERIALS_SQL, False),
    (drives.drive_capacity_by_model, drives.DRIVE_CAPACITY_BY_MODEL_SQL, True),
    (drives.drive_models_mixed_capacity, drives.DRIVE_MODELS_MIXED_CAPACITY_SQL, False),
    (drives.drive_failure_rate, drives.DRIVE_FAILURE_RATE_SQL, True),
    (drives.drive_failure_counts_all_models, drives.DRIVE_FAILURE_COUNTS_ALL_MODELS_SQL, False),
    (drives.drive_failure_rate_by_capacity, drives.DRIVE_FAILURE_RATE_BY_CAPACITY_SQL, False),
    (drives.drive_days_typed, drives.DRIVE_DAYS_TYPED_SQL, False),
    (drives.drive_first_seen, drives.DRIVE_FIRST_SEEN_SQL, False),
    (drives.drive_smart_row_sum, drives.DRIVE_SMART_ROW_SUM_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql, ordered):
    for base in (sf001, odd):
        assert_matches_sql(job(spark, base), base, sql, ordered=ordered and base == sf001)


def test_failure_rate_keeps_zero_only_on_request(spark):
    days = spark.createDataFrame(
        [("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 0), ("b", 0)], "model string, failure int"
    )
    all_models = {r.model: r.failure_rate for r in drives.failure_counts(days).collect()}
    assert all_models == {"a": 0.25, "b": 0.0}
    failed = {r.model: r.failure_rate for r in drives.failure_counts(days, keep_zero=False).collect()}
    assert failed == {"a": 0.25}


def test_typed_layout_keeps_order_and_nulls_overflow(spark):
    days = spark.createDataFrame([(1, 5.0, 1e30, None)], "x int, smart_1_raw double, smart_5_raw double, smart_9_raw double")
    out = drives.typed_layout(days)
    assert out.columns == ["x", "smart_1_raw", "smart_5_raw", "smart_9_raw"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "bigint", "bigint", "bigint"]
    assert tuple(out.first()) == (1, 5, None, None)
