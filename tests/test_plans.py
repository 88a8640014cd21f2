"""Physical plan checks: pushed filters, pruned scans, broadcasts and JVM-only evaluation."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tablecraft.plans import attendance, broadcast, drives, orders, premises


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def plan_tree(df) -> str:
    """The operator tree of the formatted plan, without the per-node details."""
    return plan_text(df).split("\n\n")[0]


SIDE_EFFECTS = {"fires.fire_feeds_merged", "fires.fire_high_confidence_extract",
                "fires.fire_search_index_export", "civic.civic_events_numbered", "orders.customer_supplier_zip"}


def test_flagship_prunes_pushes_and_broadcasts(spark, sf0001):
    text = plan_text(broadcast.commercial_share_by_channel(spark, sf0001))
    assert "ReadSchema: struct<LogServiceID:int,ProgramClassID:int,Duration:string>" in text
    assert "EqualTo(PrimaryFG,1)" in text
    assert plan_tree(broadcast.commercial_share_by_channel(spark, sf0001)).count("BroadcastHashJoin") == 2


def test_failure_report_scans_once_and_pushes_failure_filter(spark, sf0001):
    assert plan_tree(drives.drive_failure_rate(spark, sf0001)).count("Scan parquet") == 1
    assert "EqualTo(failure,1)" in plan_text(drives.drive_failed_serials(spark, sf0001))


def test_year_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(attendance.attendance_years_compared(spark, sf0001))
    assert "StringStartsWith(schoolYear,2010)" in text


def test_registry_conform_prunes_nested_fields(spark, sf0001):
    text = plan_text(premises.registry_conform_nested(spark, sf0001))
    assert "hours_of_operation" not in text.split("ReadSchema:")[1].split("\n")[0]
