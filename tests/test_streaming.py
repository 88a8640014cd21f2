"""Streaming jobs on small made-up files: results must not depend on batching or restarts."""

from __future__ import annotations

import datetime as dt

from tablecraft.plans import drives, usage
from tablecraft.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_drive_counts_survive_restart(spark, workdir):
    # The records below are made up for this test.
    schema = drives.DRIVE_DAYS_SCHEMA
    def day(d, serial, model, failure):
        return (dt.date(2019, 1, d), serial, model, 100, failure, 1) + (1.0,) * 10
    first = [day(1, "s1", "m1", 0), day(1, "s2", "m2", 0), day(2, "s1", "m1", 1)]
    second = [day(3, "s2", "m2", 0), day(1, "s3", "m1", 0), day(3, "s2", "m2", 0)]
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    jobs.drive_failure_counts_stream(spark, src, target, ckpt).awaitTermination()
    spark.createDataFrame(second, schema).repartition(2).write.mode("append").parquet(src)
    jobs.drive_failure_counts_stream(spark, src, target, ckpt, files_per_batch=1).awaitTermination()
    jobs.drive_failure_counts_stream(spark, src, target, ckpt).awaitTermination()
    expected = drives.failure_counts(spark.createDataFrame(first + second, schema))
    assert _rows(jobs.drive_failure_counts(spark, target)) == _rows(expected.select("model", "drive_days", "failures", "failure_rate"))


def test_sessions_do_not_depend_on_batches(spark, workdir):
    # The events below are made up for this test.
    noon = dt.datetime(2024, 1, 1, 12)
    minutes = {1: [0, 29, 59, 89, 700, 731], 2: [-3, 720], 3: [0, 20, 45]}
    events = [(100 * user + k, noon + dt.timedelta(minutes=m), user, "view", 1.0, None) for user, own in minutes.items() for k, m in enumerate(own)]
    events += [events[1], (999, None, 1, "view", 1.0, None), (998, noon, None, "view", 1.0, None)]
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    for part in (events[4:], events[:1] + events[2:4], events[1:2]):  # the last event joins two sessions
        spark.createDataFrame(part, jobs.USER_EVENTS_SCHEMA).write.mode("append").parquet(src)
        jobs.user_sessions_stream(spark, src, target, ckpt, files_per_batch=1).awaitTermination()
    jobs.user_sessions_stream(spark, src, target, f"{workdir}/new").awaitTermination()
    expected = [(1, noon, noon + dt.timedelta(minutes=29), 2), (1, noon + dt.timedelta(minutes=59), noon + dt.timedelta(minutes=59), 1),
                (1, noon + dt.timedelta(minutes=89), noon + dt.timedelta(minutes=89), 1), (1, noon + dt.timedelta(minutes=700), noon + dt.timedelta(minutes=700), 1),
                (1, noon + dt.timedelta(minutes=731), noon + dt.timedelta(minutes=731), 1), (2, noon - dt.timedelta(minutes=3), noon - dt.timedelta(minutes=3), 1),
                (2, noon + dt.timedelta(minutes=720), noon + dt.timedelta(minutes=720), 1), (3, noon, noon + dt.timedelta(minutes=45), 3)]
    table = spark.createDataFrame(events, jobs.USER_EVENTS_SCHEMA)
    assert sorted(tuple(r) for r in jobs.current_sessions(spark, target).collect()) == expected
    assert sorted(tuple(r) for r in usage.joined_sessions(usage.session_pieces(table)).collect()) == expected
