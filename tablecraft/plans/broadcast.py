"""TV broadcast logs: airtime per channel and program class, commercial shares, prime time.

Inputs: ``broadcast_logs`` (one row per aired item, large and growing, with
skewed feeds), ``log_services`` (feed -> channel lookup, small) and
``program_classes`` (class code lookup, small).

Plan shape: the log scan is pruned to the few columns used, the lookups are
joined plainly, so that Spark broadcasts them if they measure small, and the sums
are partially aggregated before the single shuffle on the channel key, so a
feed holding a large share of the rows never concentrates raw rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tablecraft.functions.clock import fixed_clock_seconds, time_of_day_seconds
from tablecraft.functions.ranges import in_time_ranges
from tablecraft.operators.asof import overlaps
from tablecraft.operators.metrics import conditional_share
from tablecraft.operators.shape import replicate_rows
from tablecraft.sources.files import read_delimited
from tablecraft.tables import read_table

# Program class codes that count as commercial airtime.
COMMERCIAL_CLASSES = ["COM", "PRC", "PGI", "PRO", "LOC", "SPO", "MER", "SOL"]

DEFAULT_PRIME_TIME = "06h00-08h15;20h00-21h00"

LOG_SCHEMA = StructType([
    StructField("BroadcastLogID", LongType()),
    StructField("LogServiceID", IntegerType()),
    StructField("LogDate", DateType()),
    StructField("SequenceNO", IntegerType()),
    StructField("CategoryID", IntegerType()),
    StructField("ProgramClassID", IntegerType()),
    StructField("Duration", StringType()),
    StructField("StartTime", StringType()),
    StructField("EndTime", StringType()),
    StructField("ProgramTitle", StringType()),
    StructField("Language1", StringType()),
])


SERVICES_SCHEMA = "LogServiceID int, LogIdentifierID string, PrimaryFG int"
CLASSES_SCHEMA = "ProgramClassID int, ProgramClassCD string, EnglishDescription string"


def class_codes(classes: DataFrame) -> DataFrame:
    """``ProgramClassID`` -> trimmed ``ProgramClassCD``."""
    return classes.select("ProgramClassID", F.trim("ProgramClassCD").alias("ProgramClassCD"))


def primary_channels(services: DataFrame) -> DataFrame:
    """Feeds flagged primary, with their channel name."""
    return services.where(F.col("PrimaryFG") == 1).select("LogServiceID", "LogIdentifierID")


def timed_logs(logs: DataFrame) -> DataFrame:
    """Log rows with their airtime in seconds (null when the duration is unreadable)."""
    return logs.select(
        "LogServiceID", "ProgramClassID", fixed_clock_seconds("Duration").alias("seconds")
    )


def primary_feed_airtime(logs: DataFrame, services: DataFrame, classes: DataFrame) -> DataFrame:
    """Timed rows of primary feeds with channel and class code (null when unknown)."""
    kept = timed_logs(logs).join(primary_channels(services), "LogServiceID")
    return kept.join(class_codes(classes), "ProgramClassID", "left")


def commercial_share(logs: DataFrame, services: DataFrame, classes: DataFrame,
                     commercial: list[str] = COMMERCIAL_CLASSES) -> DataFrame:
    """Commercial seconds, total seconds and their ratio per channel, primary feeds only."""
    rows = primary_feed_airtime(logs, services, classes)
    shares = conditional_share(
        rows, ["LogIdentifierID"], F.col("seconds"), F.col("ProgramClassCD").isin(commercial),
        "duration_commercial", "duration_total", "commercial_ratio",
    )
    return shares.orderBy(F.col("commercial_ratio").desc(), F.col("LogIdentifierID"))


def daily_commercial_share(logs: DataFrame, services: DataFrame, classes: DataFrame,
                           commercial: list[str] = COMMERCIAL_CLASSES) -> DataFrame:
    """Commercial share per primary channel and log date, to follow changes over time."""
    kept = logs.select("LogServiceID", "ProgramClassID", "LogDate",
                       fixed_clock_seconds("Duration").alias("seconds"))
    rows = kept.join(primary_channels(services), "LogServiceID").join(
        class_codes(classes), "ProgramClassID", "left")
    return conditional_share(
        rows, ["LogIdentifierID", "LogDate"], F.col("seconds"), F.col("ProgramClassCD").isin(commercial),
        "duration_commercial", "duration_total", "commercial_ratio",
    )


def airtime_by_class(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Items, items with known airtime and airtime seconds per class code, all feeds."""
    rows = timed_logs(logs).join(class_codes(classes), "ProgramClassID", "left")
    return rows.groupBy("ProgramClassCD").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("seconds").alias("known_items"),
        F.coalesce(F.sum("seconds"), F.lit(0)).alias("duration_seconds"),
    )


def channel_class_share(logs: DataFrame, services: DataFrame, classes: DataFrame) -> DataFrame:
    """Airtime per channel and class code and its share of the channel's airtime."""
    rows = primary_feed_airtime(logs, services, classes)
    per_class = rows.groupBy("LogIdentifierID", "ProgramClassCD").agg(
        F.coalesce(F.sum("seconds"), F.lit(0)).alias("duration_seconds")
    )
    # The window runs over the aggregated rows (channels x classes), not the logs.
    channel_total = F.sum("duration_seconds").over(Window.partitionBy("LogIdentifierID"))
    return per_class.withColumn(
        "share", F.try_divide(F.col("duration_seconds").cast("double"), channel_total.cast("double"))
    )


def flag_time_ranges(logs: DataFrame, ranges: str | Column = DEFAULT_PRIME_TIME) -> DataFrame:
    """Each log row's id, start time and whether the start falls in any of ``ranges``."""
    return logs.select(
        "BroadcastLogID", "StartTime",
        in_time_ranges(time_of_day_seconds("StartTime"), ranges).alias("in_range"),
    )


def read_pipe_logs(spark: SparkSession, folder: str, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """Read pipe-separated, headed broadcast log files of a folder with a declared schema.

    Quoted fields may hold the separator, quotes (doubled) and line breaks,
    so files are read whole; empty fields are null.
    """
    return read_delimited(spark, folder, schema, sep="|", header=True, multiline=True,
                          date_format="yyyy-MM-dd")


def read_delivered_logs(spark: SparkSession, logs: str, services: str,
                        classes: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Logs, channel lookup and class lookup from their pipe-separated, headed files."""
    return (read_pipe_logs(spark, logs),
            read_delimited(spark, services, SERVICES_SCHEMA, sep="|", header=True),
            read_delimited(spark, classes, CLASSES_SCHEMA, sep="|", header=True))


def commercial_breaks_of(logs: DataFrame, classes: DataFrame,
                         commercial: list[str] = COMMERCIAL_CLASSES) -> DataFrame:
    """Unbroken runs of commercial items of each feed, with their items and seconds.

    Runs are found within each day of a feed first.  Only a day's first and last
    run can go on into another day, so just these two are put in order over the
    whole feed, and a feed with a large share of the rows is spread over its days.
    """
    items = (logs.dropDuplicates(["BroadcastLogID"]).join(class_codes(classes), "ProgramClassID", "left")
             .select("LogServiceID", "LogDate", "SequenceNO", "BroadcastLogID", "StartTime",
                     fixed_clock_seconds("Duration").alias("seconds"),
                     F.coalesce(F.col("ProgramClassCD").isin(commercial), F.lit(False)).alias("commercial")))
    day = Window.partitionBy("LogServiceID", "LogDate")
    in_day = day.orderBy("SequenceNO", "BroadcastLogID")
    turns = F.coalesce((F.col("commercial") != F.lag("commercial").over(in_day)).cast("int"), F.lit(0))
    place = F.struct("LogDate", "SequenceNO", "BroadcastLogID", "StartTime")
    runs = (items.withColumn("turn", turns).withColumn("run", F.sum("turn").over(in_day))
            .withColumn("last_run", F.max("run").over(day))
            .groupBy("LogServiceID", "LogDate", "run", "last_run", "commercial")
            .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("items"), F.sum("seconds").alias("seconds")))
    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    feed = Window.partitionBy("LogServiceID").orderBy("LogDate", "run")
    goes_on = F.lag("commercial").over(feed) & (F.lag("LogDate").over(feed) != F.col("LogDate")) & F.col("commercial")
    joined = (runs.where(at_edge).withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("break", F.sum("begins").over(feed)).where("commercial")
              .groupBy("LogServiceID", "break")
              .agg(F.min("first").alias("first"), F.sum("items").alias("items"), F.sum("seconds").alias("seconds")))
    whole = runs.where(~at_edge & F.col("commercial")).unionByName(joined, allowMissingColumns=True)
    return whole.select("LogServiceID", F.col("first.BroadcastLogID").alias("first_log_id"), "first.LogDate",
                        "first.StartTime", "items", F.coalesce("seconds", F.lit(0)).cast("bigint").alias("duration_seconds"))


def same_programmes(logs: DataFrame, classes: DataFrame, commercial: list[str] = COMMERCIAL_CLASSES) -> DataFrame:
    """Programmes with one title that two feeds have on air together, when that begins and for how many seconds.

    A programme is any item that is not commercial; it is on air from its start for
    its known airtime, also past midnight.  Titles are compared without letter case
    and outer white space.
    """
    start = F.unix_date("LogDate").cast("bigint") * 86400 + time_of_day_seconds("StartTime")
    items = (logs.dropDuplicates(["BroadcastLogID"]).join(class_codes(classes), "ProgramClassID", "left")
             .where(~F.coalesce(F.col("ProgramClassCD").isin(commercial), F.lit(False)))
             .select(F.col("BroadcastLogID").alias("log"), F.col("LogServiceID").alias("feed"), start.alias("start"),
                     (start + fixed_clock_seconds("Duration")).alias("end"),
                     F.lower(F.regexp_replace("ProgramTitle", r"(?U)^\s+|\s+\z", "")).alias("title")).where("title != ''"))
    pairs = overlaps(items, ["title"], "start", "end", F.col("a.feed") < F.col("b.feed"))
    begin = F.greatest("a.start", "b.start")
    return pairs.select(F.col("a.log").alias("log_id_1"), F.col("b.log").alias("log_id_2"), F.col("a.feed").alias("feed_1"),
                        F.col("b.feed").alias("feed_2"), F.timestamp_seconds(begin).alias("overlap_start"),
                        (F.least("a.end", "b.end") - begin).alias("overlap_seconds"))


def subtotalled_airtime(logs: DataFrame, services: DataFrame, classes: DataFrame) -> DataFrame:
    """Items and airtime by channel, class and day, with every subtotal and the grand total, over primary feeds.

    ``grouped_by`` names the columns of a row's grouping, which tells a subtotal from
    an unknown class.  Logs are added up by all three columns before they are
    repeated for the eight groupings.
    """
    names = ["LogIdentifierID", "ProgramClassCD", "LogDate"]
    kept = logs.select("LogServiceID", "ProgramClassID", "LogDate", fixed_clock_seconds("Duration").alias("seconds"))
    rows = kept.join(primary_channels(services), "LogServiceID").join(class_codes(classes), "ProgramClassID", "left")
    finest = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds"))
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in names])
    return finest.cube(*names).agg(
        grouped_by.alias("grouped_by"), F.sum("items").alias("items"), F.sum("seconds").alias("duration_seconds")
    ).where("items > 0").select("grouped_by", *names, "items", "duration_seconds")


# --- jobs over a folder of tables -------------------------------------------------


def programmes_on_two_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Programmes that two feeds broadcast at the same time."""
    return same_programmes(read_table(spark, base, "broadcast_logs"), read_table(spark, base, "program_classes"))


def airtime_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Airtime by channel, class and day, with all subtotals."""
    return subtotalled_airtime(read_table(spark, base, "broadcast_logs"), read_table(spark, base, "log_services"),
                               read_table(spark, base, "program_classes"))


def commercial_share_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Share of each primary channel's airtime that is commercial."""
    return commercial_share(
        read_table(spark, base, "broadcast_logs"), read_table(spark, base, "log_services"),
        read_table(spark, base, "program_classes"),
    )


def commercial_share_by_channel_and_day(spark: SparkSession, base: str) -> DataFrame:
    """Commercial share of each primary channel's airtime per log date."""
    return daily_commercial_share(
        read_table(spark, base, "broadcast_logs"), read_table(spark, base, "log_services"),
        read_table(spark, base, "program_classes"),
    )


def airtime_by_program_class(spark: SparkSession, base: str) -> DataFrame:
    """Items aired and airtime per program class code, over all feeds."""
    return airtime_by_class(read_table(spark, base, "broadcast_logs"),
                            read_table(spark, base, "program_classes"))


def channel_class_airtime(spark: SparkSession, base: str) -> DataFrame:
    """Per primary channel and class code, airtime and its share of the channel."""
    return channel_class_share(
        read_table(spark, base, "broadcast_logs"), read_table(spark, base, "log_services"),
        read_table(spark, base, "program_classes"),
    )


def aired_in_time_ranges(spark: SparkSession, base: str, ranges: str = DEFAULT_PRIME_TIME) -> DataFrame:
    """Whether each aired item starts inside the given time ranges (prime time by default)."""
    return flag_time_ranges(read_table(spark, base, "broadcast_logs"), ranges)


def replicated_rows(spark: SparkSession, base: str, n: int = 61) -> DataFrame:
    """``n`` numbered copies of the channel lookup, made in one scan."""
    return replicate_rows(read_table(spark, base, "log_services"), n)


def commercial_breaks(spark: SparkSession, base: str) -> DataFrame:
    """The commercial breaks of every feed."""
    return commercial_breaks_of(read_table(spark, base, "broadcast_logs"), read_table(spark, base, "program_classes"))


_SECONDS_SQL = """CASE WHEN regexp_full_match(substr(Duration, 1, 2), '[0-9]{2}')
                  AND regexp_full_match(substr(Duration, 4, 2), '[0-9]{2}')
                  AND regexp_full_match(substr(Duration, 7, 2), '[0-9]{2}')
             THEN CAST(substr(Duration, 1, 2) AS BIGINT) * 3600
                + CAST(substr(Duration, 4, 2) AS BIGINT) * 60
                + CAST(substr(Duration, 7, 2) AS BIGINT) END"""

COMMERCIAL_SHARE_BY_CHANNEL_SQL = f"""
WITH rows AS (
  SELECT s.LogIdentifierID, trim(c.ProgramClassCD) AS code, {_SECONDS_SQL} AS seconds
  FROM broadcast_logs l
  JOIN log_services s ON l.LogServiceID = s.LogServiceID AND s.PrimaryFG = 1
  LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID)
SELECT LogIdentifierID,
       CAST(COALESCE(SUM(CASE WHEN code IN ('COM','PRC','PGI','PRO','LOC','SPO','MER','SOL')
                              THEN seconds END), 0) AS BIGINT) AS duration_commercial,
       CAST(COALESCE(SUM(seconds), 0) AS BIGINT) AS duration_total,
       CAST(COALESCE(SUM(CASE WHEN code IN ('COM','PRC','PGI','PRO','LOC','SPO','MER','SOL')
                              THEN seconds END), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM(seconds), 0) AS DOUBLE), 0) AS commercial_ratio
FROM rows GROUP BY LogIdentifierID
ORDER BY commercial_ratio DESC NULLS LAST, LogIdentifierID
"""

COMMERCIAL_SHARE_BY_CHANNEL_AND_DAY_SQL = f"""
WITH rows AS (
  SELECT s.LogIdentifierID, l.LogDate, trim(c.ProgramClassCD) AS code, {_SECONDS_SQL} AS seconds
  FROM broadcast_logs l
  JOIN log_services s ON l.LogServiceID = s.LogServiceID AND s.PrimaryFG = 1
  LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID)
SELECT LogIdentifierID, LogDate,
       CAST(COALESCE(SUM(CASE WHEN code IN ('COM','PRC','PGI','PRO','LOC','SPO','MER','SOL')
                              THEN seconds END), 0) AS BIGINT) AS duration_commercial,
       CAST(COALESCE(SUM(seconds), 0) AS BIGINT) AS duration_total,
       CAST(COALESCE(SUM(CASE WHEN code IN ('COM','PRC','PGI','PRO','LOC','SPO','MER','SOL')
                              THEN seconds END), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM(seconds), 0) AS DOUBLE), 0) AS commercial_ratio
FROM rows GROUP BY LogIdentifierID, LogDate
"""

AIRTIME_BY_PROGRAM_CLASS_SQL = f"""
SELECT trim(c.ProgramClassCD) AS ProgramClassCD, COUNT(*) AS items,
       COUNT({_SECONDS_SQL}) AS known_items,
       CAST(COALESCE(SUM({_SECONDS_SQL}), 0) AS BIGINT) AS duration_seconds
FROM broadcast_logs l LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID
GROUP BY 1
"""

CHANNEL_CLASS_AIRTIME_SQL = f"""
WITH per AS (
  SELECT s.LogIdentifierID, trim(c.ProgramClassCD) AS ProgramClassCD,
         CAST(COALESCE(SUM({_SECONDS_SQL}), 0) AS BIGINT) AS duration_seconds
  FROM broadcast_logs l
  JOIN log_services s ON l.LogServiceID = s.LogServiceID AND s.PrimaryFG = 1
  LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID
  GROUP BY 1, 2)
SELECT LogIdentifierID, ProgramClassCD, duration_seconds,
       CAST(duration_seconds AS DOUBLE)
         / NULLIF(SUM(duration_seconds) OVER (PARTITION BY LogIdentifierID), 0) AS share
FROM per
"""

def reload_days(delivery: DataFrame, target: str) -> DataFrame:
    """Load a delivery of logs into the table kept by day in folder ``target``; returns the table.

    Every ``LogDate`` that the delivery holds replaces that day in the table, and all
    other days stay, so a delivery may be corrected or loaded again.  An empty delivery
    changes nothing, and makes an empty table if there is none.  Rows are spread by day
    before writing, and a very large day over several files.
    """
    (delivery.hint("rebalance", "LogDate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("LogDate").parquet(target))
    return delivery.sparkSession.read.schema(delivery.schema).parquet(target).select(delivery.columns)


IN_TIME_RANGES_SQL = """
WITH t AS (
  SELECT BroadcastLogID, StartTime,
         CASE WHEN regexp_full_match(StartTime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(substr(StartTime, 1, 2) AS INT) * 3600 + CAST(substr(StartTime, 4, 2) AS INT) * 60
                 + CAST(substr(StartTime, 7, 2) AS INT) END AS s
  FROM broadcast_logs)
SELECT BroadcastLogID, StartTime,
       CASE WHEN s IS NULL THEN NULL
            ELSE (s BETWEEN 6 * 3600 AND 8 * 3600 + 15 * 60) OR (s BETWEEN 20 * 3600 AND 21 * 3600) END
         AS in_range
FROM t
"""

REPLICATED_ROWS_SQL = """
SELECT CAST(g.copy AS INT) AS copy, s.LogServiceID, s.LogIdentifierID, s.PrimaryFG
FROM log_services s, (SELECT range AS copy FROM range(1, 62)) g
"""

COMMERCIAL_BREAKS_SQL = f"""
WITH items AS (
  SELECT l.*, {_SECONDS_SQL} AS seconds,
         COALESCE(trim(ProgramClassCD) IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL'), FALSE) AS c
  FROM (SELECT DISTINCT ON (BroadcastLogID) * FROM broadcast_logs) l LEFT JOIN program_classes USING (ProgramClassID)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY LogServiceID ORDER BY LogDate, SequenceNO, BroadcastLogID)
          - row_number() OVER (PARTITION BY LogServiceID, c ORDER BY LogDate, SequenceNO, BroadcastLogID) AS g
  FROM items)
SELECT LogServiceID, arg_min(BroadcastLogID, (LogDate, SequenceNO, BroadcastLogID)) AS first_log_id,
       MIN(LogDate) AS LogDate, arg_min(StartTime, (LogDate, SequenceNO, BroadcastLogID)) AS StartTime,
       COUNT(*) AS items, COALESCE(SUM(seconds), 0) AS duration_seconds
FROM numbered WHERE c GROUP BY LogServiceID, g
"""

PROGRAMMES_ON_TWO_FEEDS_SQL = f"""
WITH items AS (
  SELECT DISTINCT BroadcastLogID AS log, LogServiceID AS feed, lower(trim(ProgramTitle)) AS title,
         CAST(LogDate AS TIMESTAMP) + CAST(StartTime AS INTERVAL) AS start_at, {_SECONDS_SQL} AS seconds
  FROM broadcast_logs l LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID
  WHERE regexp_full_match(StartTime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND trim(ProgramTitle) != ''
    AND coalesce(trim(ProgramClassCD) NOT IN ('COM','PRC','PGI','PRO','LOC','SPO','MER','SOL'), true)),
timed AS (SELECT *, start_at + to_seconds(seconds) AS end_at FROM items WHERE seconds > 0)
SELECT a.log AS log_id_1, b.log AS log_id_2, a.feed AS feed_1, b.feed AS feed_2, greatest(a.start_at, b.start_at) AS overlap_start,
       date_diff('second', greatest(a.start_at, b.start_at), least(a.end_at, b.end_at)) AS overlap_seconds
FROM timed a JOIN timed b ON a.title = b.title AND a.feed < b.feed AND a.start_at < b.end_at AND b.start_at < a.end_at
"""

AIRTIME_SUBTOTALS_SQL = f"""
WITH rows AS (
  SELECT s.LogIdentifierID, trim(c.ProgramClassCD) AS ProgramClassCD, l.LogDate, {_SECONDS_SQL} AS seconds
  FROM broadcast_logs l
  JOIN log_services s ON l.LogServiceID = s.LogServiceID AND s.PrimaryFG = 1
  LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID)
SELECT concat_ws(',', CASE WHEN GROUPING(LogIdentifierID) = 0 THEN 'LogIdentifierID' END,
                 CASE WHEN GROUPING(ProgramClassCD) = 0 THEN 'ProgramClassCD' END,
                 CASE WHEN GROUPING(LogDate) = 0 THEN 'LogDate' END) AS grouped_by,
       LogIdentifierID, ProgramClassCD, LogDate, COUNT(*) AS items, CAST(coalesce(SUM(seconds), 0) AS BIGINT) AS duration_seconds
FROM rows GROUP BY CUBE (LogIdentifierID, ProgramClassCD, LogDate) HAVING COUNT(*) > 0
"""
