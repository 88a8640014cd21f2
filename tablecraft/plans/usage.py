"""How people use a product: sessions, active users, and steps completed in order.

Input: ``events``, one row per event (growing, with repeats and late rows).  Rows
without a user or a time don't count.  A user may cause a large share of all events,
so every report works on a user's days first and only joins their results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.tables import kept, read_table

SESSION_GAP = "30 minutes"
STEPS = ("signup", "view", "click", "purchase")

#: Base-2 logarithm of a summary's size: 14 keeps estimates within 2% nearly always, in some 10 KB a day.
SUMMARY_SIZE = 14


def _known(events: DataFrame) -> DataFrame:
    return events.where("user_id is not null and ts is not null")


def session_pieces(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Runs of each user's events within a day: ``user_id``, ``first``, ``last`` and the set of ``event_ids``.

    Pieces of any batches of events can be joined to sessions later on, whatever they overlap.
    """
    rows = _known(events).select("user_id", "ts", "event_id").distinct().withColumn("day", F.to_date("ts"))
    in_order = Window.partitionBy("user_id", "day").orderBy("ts")
    begins = F.coalesce(F.col("ts") >= F.lag("ts").over(in_order) + F.expr(f"interval {gap}"), F.lit(True))
    runs = rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return runs.groupBy("user_id", "day", "run").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.collect_set("event_id").alias("event_ids")).drop("day", "run")


def joined_sessions(pieces: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions made of :func:`session_pieces`: each begins ``gap`` or more after all earlier events of its user."""
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") >= before + F.expr(f"interval {gap}"), F.lit(True))
    placed = pieces.withColumn("begin", F.when(begins, F.col("first"))).withColumn(
        "session_start", F.last("begin", True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ids = placed.select("user_id", "session_start", "last", F.explode("event_ids").alias("event_id"))
    return ids.groupBy("user_id", "session_start").agg(F.max("last").alias("last_event"), F.count_distinct("event_id").alias("events"))


def daily_summaries(events: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One small summary (a HyperLogLog sketch) of the different users of each ``day``, to be stored."""
    return _known(events).groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", size).alias("users"))


def estimated_users(summaries: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Different users in the periods of so many days up to each day, from :func:`daily_summaries` alone.

    A summary goes to every day whose period holds it, and summaries of a day are
    merged, so a user active on several days counts once.
    """
    ahead = summaries.select("day", "users", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).cast("double").alias(f"users_{n}") for n in periods]
    return ahead.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(F.min("age").alias("_latest"), *merged).where("_latest = 0").drop("_latest")


def counted_users(events: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """The same numbers exactly, from the events themselves.

    An active day counts for the days after it, until the period ends or the user's
    next active day takes over.  So each user's days only add one and take it away
    again, and the numbers are sums over these changes.
    """
    days = _known(events).select("user_id", F.to_date("ts").alias("day")).distinct()
    days = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    ends = [F.struct(F.least(F.date_add("day", n), F.col("next_day")).alias("day"), *[F.lit(-int(n == m)).alias(f"users_{m}") for m in periods]) for n in periods]
    begin = F.struct("day", *[F.lit(1).alias(f"users_{n}") for n in periods])
    changes = days.select(F.explode(F.array(begin, *ends)).alias("change"), F.col("day").alias("active"))
    sums = changes.groupBy("change.day").agg(*[F.sum(f"change.users_{n}").alias(f"users_{n}") for n in periods],
                                            F.max(F.col("change.day") == F.col("active")).alias("seen"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return sums.select("day", "seen", *[F.sum(f"users_{n}").over(so_far).alias(f"users_{n}") for n in periods]).where("seen").drop("seen")


def step_progress(events: DataFrame, steps: Sequence[str] = STEPS, hours: int = 24) -> DataFrame:
    """How many of ``steps`` each user completes in order within ``hours`` of the first one, at best.

    Each event of the first step starts an attempt.  A further step needs an event
    later than the step before; other events in between don't matter, and events of
    one moment can't follow each other.  The best attempt has the most steps, then
    the earliest start.

    Taking the earliest possible event for every step reaches as many steps as any
    other choice.  An attempt needs no event beyond its limit, so a user's time is cut
    into stretches of that length, each with the one after it.
    """
    width = hours * 3_600_000_000
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.expr("extract(second from ts)")
    at = F.unix_date(F.to_date("ts")).cast("bigint") * 86_400_000_000 + (second * 1_000_000).cast("bigint")
    moves = (_known(events).where(F.col("event_type").isin(list(steps))).select("user_id", "event_type", "ts", at.alias("at")).distinct()
             .withColumn("own", F.floor(F.col("at") / width)).withColumn("stretch", F.explode(F.array("own", F.col("own") - 1))))
    later = Window.partitionBy("user_id", "stretch").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    here = F.array(F.struct("at", "ts"))
    path = here
    for k in reversed(range(1, len(steps))):
        moves = moves.withColumn(f"from_{k}", F.min(F.when(F.col("event_type") == steps[k], path)).over(later))
        path = F.concat(here, F.coalesce(f"from_{k}", F.slice(here, 1, 0)))
    done = F.filter(path, lambda step: step["at"] <= F.col("at") + width)
    attempts = moves.where((F.col("event_type") == steps[0]) & (F.col("own") == F.col("stretch"))).withColumn("done", done)
    best = attempts.groupBy("user_id").agg(F.min(F.struct(
        (-F.size("done")).alias("less"), F.col("ts").alias("started_at"), F.element_at("done", -1)["ts"].alias("reached_at"))).alias("best"))
    return best.select("user_id", (-F.col("best.less")).alias("steps_done"), "best.started_at", "best.reached_at")


# --- jobs over a folder of tables -------------------------------------------------


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of all users, half an hour of silence apart."""
    return joined_sessions(session_pieces(read_table(spark, base, "events")))


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated users of each day and of the 7 and 30 days up to it, from stored daily summaries."""
    return estimated_users(kept(daily_summaries(read_table(spark, base, "events")), "daily-users"))


def user_step_progress(spark: SparkSession, base: str) -> DataFrame:
    """How far each user gets from signing up to a purchase within a day."""
    return step_progress(read_table(spark, base, "events"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, coalesce(ts >= lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS last_event, COUNT(DISTINCT event_id) AS events FROM s GROUP BY user_id, session
"""

COUNTED_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT t.day, COUNT(DISTINCT CASE WHEN d.day = t.day THEN d.user_id END) AS users_1,
       COUNT(DISTINCT CASE WHEN d.day > t.day - 7 THEN d.user_id END) AS users_7, COUNT(DISTINCT d.user_id) AS users_30
FROM (SELECT DISTINCT day FROM d) t JOIN d ON d.day BETWEEN t.day - 29 AND t.day GROUP BY t.day
"""
