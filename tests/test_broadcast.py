"""Broadcast log jobs against their SQL statements, plus edge cases on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablecraft.functions.clock import fixed_clock_seconds
from tablecraft.plans import broadcast as bc
from tests.compare import assert_matches_sql


def test_commercial_share_matches_sql(spark, sf001):
    df = bc.commercial_share_by_channel(spark, sf001)
    assert_matches_sql(df, sf001, bc.COMMERCIAL_SHARE_BY_CHANNEL_SQL, ordered=True)


def test_commercial_share_on_odd_rows(spark, odd):
    df = bc.commercial_share_by_channel(spark, odd)
    assert_matches_sql(df, odd, bc.COMMERCIAL_SHARE_BY_CHANNEL_SQL)


def test_daily_commercial_share_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_matches_sql(bc.commercial_share_by_channel_and_day(spark, base), base,
                           bc.COMMERCIAL_SHARE_BY_CHANNEL_AND_DAY_SQL)


def test_airtime_by_class_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_matches_sql(bc.airtime_by_program_class(spark, base), base, bc.AIRTIME_BY_PROGRAM_CLASS_SQL)


def test_channel_class_airtime_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_matches_sql(bc.channel_class_airtime(spark, base), base, bc.CHANNEL_CLASS_AIRTIME_SQL)


def test_in_time_ranges_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_matches_sql(bc.aired_in_time_ranges(spark, base), base, bc.IN_TIME_RANGES_SQL)


def test_replicated_rows_matches_sql(spark, sf001):
    df = bc.replicated_rows(spark, sf001)
    assert_matches_sql(df, sf001, bc.REPLICATED_ROWS_SQL)


def test_duration_pieces(spark):
    rows = spark.createDataFrame(
        [("01:02:03.9",), ("25:00:00",), ("bad",), ("0:00:20",), (None,), ("00-01-02",)], "d string"
    )
    got = [r[0] for r in rows.select(fixed_clock_seconds("d")).collect()]
    assert got == [3723, 90000, None, None, None, 62]


def test_share_edge_cases(spark):
    # The records below are made up for this test.
    logs = spark.createDataFrame(
        [(1, 1, "00:00:30.0"), (1, 2, "00:01:00.0"), (1, 9, "00:00:10.0"), (2, 1, "n/a")],
        "LogServiceID int, ProgramClassID int, Duration string",
    )
    services = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, "C", 0)],
                                     "LogServiceID int, LogIdentifierID string, PrimaryFG int")
    classes = spark.createDataFrame([(1, "COM  ", "x"), (2, "PGR", "y")],
                                    "ProgramClassID int, ProgramClassCD string, EnglishDescription string")
    got = {r[0]: tuple(r[1:]) for r in bc.commercial_share(logs, services, classes).collect()}
    assert got["A"] == (30, 100, 0.3)
    assert got["B"] == (0, 0, None)


def test_ranges_boundaries(spark):
    rows = spark.createDataFrame(
        [(1, "08:15:00"), (2, "08:15:01"), (3, "20:30:00"), (4, None), (5, "8:00:00"), (6, "24:00:00")],
        "BroadcastLogID long, StartTime string",
    )
    got = {r[0]: r[2] for r in bc.flag_time_ranges(rows).collect()}
    assert got == {1: True, 2: False, 3: True, 4: None, 5: None, 6: None}
    first = {r[0]: r[2] for r in bc.flag_time_ranges(rows).collect()}
    assert first[3] is True
    only_first = bc.flag_time_ranges(rows, F.lit("06h00-08h15;20h00-21h00"))
    assert {r[0]: r[2] for r in only_first.collect()}[3] is True
    reversed_range = {r[0]: r[2] for r in bc.flag_time_ranges(rows, "21h00-20h00;bad").collect()}
    assert reversed_range[3] is False


def test_trailing_line_break_is_not_a_valid_range_or_time(spark):
    rows = spark.createDataFrame([(1, "07:00:00"), (2, "07:00:00\n")], "BroadcastLogID long, StartTime string")
    with_break = {r[0]: r[2] for r in bc.flag_time_ranges(rows, F.lit("06h00-08h15\n")).collect()}
    assert with_break == {1: False, 2: None}


def test_malformed_per_row_ranges_never_raise(spark):
    rows = spark.createDataFrame([(100, "junk;;xxhyy-zzhww"), (25200, "bad;06h00-08h15"), (1, None)],
                                 "t int, r string")
    got = [r.hit for r in rows.select(in_time_ranges_col("t", "r").alias("hit")).collect()]
    assert got == [False, True, None]


def in_time_ranges_col(t, r):
    from tablecraft.functions.ranges import in_time_ranges

    return in_time_ranges(t, F.col(r))


def test_commercial_share_from_delivered_pipe_files(spark, workdir):
    # The records below are made up for this test.
    import os

    for name, body in {
        "logs/a.csv": "BroadcastLogID|LogServiceID|LogDate|SequenceNO|CategoryID|ProgramClassID|Duration|"
                      "StartTime|EndTime|ProgramTitle|Language1\n"
                      '1|7|2019-01-01|1||1|00:00:30.0000000|06:00:00|06:00:30|"Ad | spot"|E\n'
                      "2|7|2019-01-01|2||9|00:01:30.0000000|06:00:30|06:02:00|Show|E\n",
        "services/s.csv": "LogServiceID|LogIdentifierID|PrimaryFG\n7|CHAN|1\n",
        "classes/c.csv": "ProgramClassID|ProgramClassCD|EnglishDescription\n1|COM  |Commercial\n9|PGR|Program\n",
    }.items():
        os.makedirs(os.path.dirname(f"{workdir}/{name}"), exist_ok=True)
        with open(f"{workdir}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    logs, services, classes = bc.read_delivered_logs(spark, f"{workdir}/logs", f"{workdir}/services",
                                                     f"{workdir}/classes")
    assert logs.where(F.col("BroadcastLogID") == 1).first().ProgramTitle == "Ad | spot"
    got = [tuple(r) for r in bc.commercial_share(logs, services, classes).collect()]
    assert got == [("CHAN", 30, 120, 0.25)]


def test_a_delivery_replaces_only_its_days(spark, workdir):
    def logs(rows):
        return spark.createDataFrame(rows, "id long, LogDate string, title string").withColumn("LogDate", F.to_date("LogDate"))

    def held(table):
        return sorted((r.id, str(r.LogDate), r.title) for r in table.collect())

    target = f"{workdir}/days"
    first = logs([(1, "2019-01-01", "a"), (2, "2019-01-02", None), (2, "2019-01-02", None), (3, "2019-01-03", "")])
    table = bc.reload_days(first, target)
    assert table.columns == first.columns and table.dtypes == first.dtypes and held(table) == held(first)
    second = logs([(4, "2019-01-03", "new"), (5, "2019-01-04", "x")])
    for _ in range(2):
        assert held(bc.reload_days(second, target)) == held(first.where("id < 3").unionAll(second))
    assert held(bc.reload_days(second.limit(0), target)) == held(first.where("id < 3").unionAll(second))
