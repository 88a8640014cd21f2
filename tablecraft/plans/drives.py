"""Disk-drive health snapshots: failures, failure rates, capacities, typed layouts.

Input: ``drive_days``, one row per drive and day (the largest table; one
model holds about a tenth of all rows).  The reports are grouped
aggregates (one, or two for the per-drive summary) whose partial results
are combined per partition before each shuffle, so the dominant model is
reduced on the map side rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tablecraft.functions.columns import as_column
from tablecraft.operators.asof import last_before
from tablecraft.operators.metrics import event_rate
from tablecraft.operators.ranking import best_per_key
from tablecraft.operators.shape import cast_matching
from tablecraft.sources.files import read_delimited
from tablecraft.tables import kept, read_table

GIB = float(1024 ** 3)

SMART_RAW = ["smart_1_raw", "smart_5_raw", "smart_9_raw", "smart_12_raw", "smart_187_raw",
             "smart_194_raw", "smart_197_raw", "smart_198_raw", "smart_241_raw", "smart_242_raw"]

# Counters of reallocated, uncorrectable, pending and unreadable sectors.
ERROR_COUNTERS = ["smart_5_raw", "smart_187_raw", "smart_197_raw", "smart_198_raw"]

DRIVE_DAYS_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("serial_number", StringType()),
     StructField("model", StringType()), StructField("capacity_bytes", LongType()),
     StructField("failure", IntegerType()), StructField("smart_1_normalized", IntegerType())]
    + [StructField(c, DoubleType()) for c in SMART_RAW]
)


def failed_serials(days: DataFrame) -> DataFrame:
    """Drives with a failure row: earliest failure date and the model on that row.

    The ``failure = 1`` filter is pushed into the Parquet scan.
    """
    first = days.where(F.col("failure") == 1).groupBy("serial_number").agg(
        F.min(F.struct("date", "model")).alias("f")
    )
    return first.select("serial_number", F.col("f.model").alias("model"),
                        F.col("f.date").alias("failure_date"))


def capacity_by_model(days: DataFrame) -> DataFrame:
    """Smallest and largest capacity per model in GiB (the -1 sentinel included)."""
    return days.groupBy("model").agg(
        (F.min("capacity_bytes") / GIB).alias("min_GB"), (F.max("capacity_bytes") / GIB).alias("max_GB")
    )


def models_mixed_capacity(days: DataFrame) -> DataFrame:
    """Models whose smallest and largest reported capacity differ."""
    return capacity_by_model(days).where(F.col("min_GB") != F.col("max_GB"))


def failure_counts(days: DataFrame, keep_zero: bool = True) -> DataFrame:
    """Drive-days, failures and failure rate per model."""
    return event_rate(days, ["model"], F.col("failure") == 1, "drive_days", "failures",
                      "failure_rate", keep_zero)


def failure_counts_by_capacity(days: DataFrame) -> DataFrame:
    """Drive-days, failures and failure rate per model and reported capacity (GiB)."""
    sized = days.withColumn("capacity_GB", F.col("capacity_bytes") / GIB)
    return event_rate(sized, ["model", "capacity_GB"], F.col("failure") == 1, "drive_days", "failures",
                      "failure_rate", keep_zero=True)


def typed_layout(days: DataFrame) -> DataFrame:
    """Every ``smart*`` column as bigint (null when it cannot be held), order kept."""
    return cast_matching(days, lambda name: name.startswith("smart"), "bigint")


def raw_counter_sum(days: DataFrame) -> DataFrame:
    """Per snapshot, the sum of all ``smart_*_raw`` counters as bigint.

    Null when any counter is null; ``try_add`` turns an overflow into null
    rather than failing the job.
    """
    raws = [c for c in days.columns if c.startswith("smart_") and c.endswith("_raw")]
    total = as_column(raws[0]).try_cast("bigint")
    for c in raws[1:]:
        total = F.try_add(total, as_column(c).try_cast("bigint"))
    return days.select("date", "serial_number", total.alias("smart_raw_sum"))


def first_seen(days: DataFrame) -> DataFrame:
    """Per drive: first and last day, the first day's model and capacity, days reported.

    Two grouped aggregates, each partially combined before its shuffle:
    per drive and day (collapsing repeated snapshots on the map side), then
    per drive.  A drive with a huge number of repeated rows is therefore
    reduced before any shuffle instead of landing whole in one task.
    """
    per_day = days.groupBy("serial_number", "date").agg(
        F.min(F.struct("model", "capacity_bytes")).alias("d")
    )
    per_drive = per_day.groupBy("serial_number").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.struct("date", "d")).alias("first"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    return per_drive.select(
        "serial_number", "first_date", "last_date", F.col("first.d.model").alias("model"),
        F.col("first.d.capacity_bytes").alias("capacity_bytes"), "days_reported",
    )


def read_daily_snapshots(spark: SparkSession, folder: str, pattern: str = "2019-01-*.csv",
                         schema: StructType = DRIVE_DAYS_SCHEMA) -> DataFrame:
    """Read the headed daily CSV files of ``folder`` whose names match ``pattern``.

    The glob is resolved by the file listing, so files outside the pattern
    are never opened; the declared schema avoids an inference pass.
    """
    return read_delimited(spark, f"{folder.rstrip('/')}/{pattern}", schema, header=True,
                          date_format="yyyy-MM-dd")


def failure_signals(drive_days: DataFrame, counters: Sequence[str] = ERROR_COUNTERS) -> DataFrame:
    """How often each error counter is above zero on failed and on surviving drives.

    A drive is judged by its row of the latest date.  One row per counter; a
    drive without a value there is left out of that counter only, and a share
    is null when no drive is left.
    """
    latest = best_per_key(drive_days.select("serial_number", "date", "failure", *counters), ["serial_number"], ["date"])
    failed = F.coalesce(F.col("failure") == 1, F.lit(False))

    def signal(counter: str) -> Column:
        value, out = as_column(counter), [F.lit(counter).alias("counter")]
        for kind, own in (("failed", failed), ("surviving", ~failed)):
            known = F.when(own & value.isNotNull(), (value > 0).cast("double"))
            out += [F.count(known).alias(f"{kind}_drives"), F.avg(known).alias(f"{kind}_share")]
        return F.struct(*out)

    return latest.agg(F.array(*[signal(c) for c in counters]).alias("signals")).select(F.inline("signals"))


def counters_before_failure(days: DataFrame, days_before: int = 7) -> DataFrame:
    """Health counters of each failed drive as they stood ``days_before`` days before it failed, or at the last report before that.

    One row per drive and failure date.  A drive without so early a report keeps its row, with nulls.
    """
    smart = [c for c in days.columns if c.lower().startswith("smart_")]
    failures = days.where("failure = 1").groupBy("serial_number", F.col("date").alias("failed_on")).agg(F.max("model").alias("model"))
    asked = failures.withColumn("moment", F.date_sub("failed_on", days_before))
    found = last_before(asked, days.select("serial_number", "date", *smart), ["serial_number"], "moment", "date", "seen")
    return found.select("serial_number", "failed_on", "model", F.col("seen.date").alias("seen_on"),
                        *[F.col("seen")[c].alias(c) for c in smart])


def survival_by_age(days: DataFrame) -> DataFrame:
    """Share of each model's drives that survive to each age at which any fails; running drives count as unfinished.

    Age is the days a drive has run.  A drive is at risk from its lowest to its
    highest age, so one that was first seen old doesn't count among the young.
    """
    age = F.floor(F.col("smart_9_raw") / 24)
    drives = days.groupBy("serial_number").agg(
        F.max(F.struct("date", "model", "failure")).alias("latest"), F.min(age).alias("youngest"), F.max(age).alias("oldest")
    ).where(F.col("oldest").isNotNull())
    failed = F.when(F.col("latest.failure") == 1, 1).otherwise(0)
    changes = drives.select(F.col("latest.model").alias("model"), F.inline(F.array(
        F.struct(F.col("youngest").alias("age_days"), F.lit(1).alias("enter"), F.lit(0).alias("leave"), F.lit(0).alias("failed")),
        F.struct(F.col("oldest").alias("age_days"), F.lit(0).alias("enter"), F.lit(1).alias("leave"), failed.alias("failed")))))
    ages = changes.groupBy("model", "age_days").agg(*[F.sum(c).alias(c) for c in ("enter", "leave", "failed")])
    so_far = Window.partitionBy("model").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    counted = ages.withColumn("at_risk", F.sum("enter").over(so_far) - F.sum("leave").over(so_far) + F.col("leave")).where("failed > 0")
    return counted.select("model", "age_days", "at_risk", F.col("failed").alias("failures"),
                          F.product(1 - F.col("failed") / F.col("at_risk")).over(so_far).alias("survival"))


def reported_days(days: DataFrame) -> DataFrame:
    """``serial_number``, ``date`` and whether the drive ``failed`` that day, once for each day."""
    return days.groupBy("serial_number", "date").agg(F.max(F.coalesce(F.col("failure") == 1, F.lit(False))).alias("failed"))


def silences(reported: DataFrame, days: int = 7) -> DataFrame:
    """Each time a drive stopped reporting for more than ``days`` days without having failed.

    ``reported`` are the :func:`reported_days`, repeats allowed.  ``alarm_date`` is the
    first day that made the silence too long, ``back_date`` the next report, if any.  A
    drive that never came back is judged by the latest date of all.
    """
    once = reported.groupBy("serial_number", "date").agg(F.max("failed").alias("failed"))
    back = once.withColumn("back_date", F.lead("date").over(Window.partitionBy("serial_number").orderBy("date")))
    until = F.coalesce("back_date", reported.agg(F.max("date")).scalar())
    silent = back.where(~F.col("failed") & (until > F.date_add("date", days)))
    return silent.select("serial_number", F.col("date").alias("last_date"), F.date_add("date", days + 1).alias("alarm_date"), "back_date")


def weekly_states(days: DataFrame, until: date, counters: Sequence[str] = ERROR_COUNTERS) -> DataFrame:
    """How each running drive stood at ``until`` and whole weeks before it, judged by the seven days before each such ``moment``.

    ``<counter>_level`` is the logarithm of the week's highest value and
    ``<counter>_growth`` that of its rise within the week; a counter that wasn't
    reported counts as zero.  Weeks whose last report is a failure are left out.
    """
    end = F.lit(until)
    week = F.floor((F.datediff(end, "date") - 1) / 7).cast("int")
    measures = []
    for c in counters:
        value = F.greatest(as_column(c), F.lit(0.0))
        measures += [F.coalesce(F.log1p(F.max(value)), F.lit(0.0)).alias(f"{c}_level"),
                     F.coalesce(F.log1p(F.max(value) - F.min(value)), F.lit(0.0)).alias(f"{c}_growth")]
    states = days.where(F.col("date") < end).groupBy("serial_number", F.date_sub(end, week * 7).alias("moment")).agg(
        F.max(F.struct("date", "failure"))["failure"].alias("failure"), *measures)
    return states.where("failure = 0").drop("failure")


def failure_forecast(drive_days: DataFrame, as_of: date, days: int = 30, counters: Sequence[str] = ERROR_COUNTERS) -> DataFrame:
    """``risk`` of each running drive to fail within ``days`` days from ``as_of`` on, learned from what was known before.

    Running are the drives whose last report before ``as_of`` is no failure and at
    most seven days old.  A logistic regression on :func:`weekly_states` learns from
    all weeks whose following ``days`` days had passed by ``as_of``.  One imagined
    drive that failed with every counter raised, and one that ran on without errors,
    are always added: they rank a fleet that has seen no failure yet by its counters.
    """
    spark, before = drive_days.sparkSession, drive_days.where(F.col("date") < F.lit(as_of))
    failures = before.where("failure = 1").groupBy("serial_number").agg(F.collect_set("date").alias("failed_on"))
    failed = F.exists("failed_on", lambda d: (d >= F.col("moment")) & (d < F.date_add("moment", days)))
    past = weekly_states(before, as_of - timedelta(days), counters).join(failures, "serial_number", "left")
    names = [f"{c}_{kind}" for c in counters for kind in ("level", "growth")]
    imagined = spark.range(2).select(F.col("id").cast("double").alias("label"), *[(F.col("id") * F.log1p(F.lit(100.0))).alias(n) for n in names])
    examples = past.select(F.coalesce(failed, F.lit(False)).cast("double").alias("label"), *names).unionByName(imagined)
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(regParam=1e-3).fit(vectors.transform(kept(examples, "drive-weeks")))

    # Written out as a sum, the model goes to tasks without the session that a fitted one may hold on to.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray().tolist()):
        margin += F.col(name) * weight
    now = weekly_states(before.where(F.col("date") >= F.lit(as_of - timedelta(7))), as_of, counters)
    return now.select("serial_number", (1 / (1 + F.exp(-margin))).alias("risk"))


# --- jobs over a folder of tables -------------------------------------------------


def drive_failed_serials(spark: SparkSession, base: str) -> DataFrame:
    """Failed drives with their first failure date and model."""
    return failed_serials(read_table(spark, base, "drive_days"))


def drive_capacity_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Capacity range per model in GiB, largest first."""
    return capacity_by_model(read_table(spark, base, "drive_days")).orderBy(
        F.col("max_GB").desc(), F.col("model"))


def drive_models_mixed_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Models reported with more than one capacity."""
    return models_mixed_capacity(read_table(spark, base, "drive_days"))


def drive_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate per model that failed at least once, highest first."""
    return failure_counts(read_table(spark, base, "drive_days"), keep_zero=False).orderBy(
        F.col("failure_rate").desc(), F.col("model"))


def drive_failure_counts_all_models(spark: SparkSession, base: str) -> DataFrame:
    """Drive-days, failures and failure rate for every model."""
    return failure_counts(read_table(spark, base, "drive_days"), keep_zero=True)


def drive_failure_rate_by_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate per model and capacity, since some models come in several capacities."""
    return failure_counts_by_capacity(read_table(spark, base, "drive_days"))


def drive_days_typed(spark: SparkSession, base: str) -> DataFrame:
    """Drive snapshots with every smart counter as bigint."""
    return typed_layout(read_table(spark, base, "drive_days"))


def drive_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each drive's first and last day, first model and capacity, days reported."""
    return first_seen(read_table(spark, base, "drive_days"))


def drive_smart_row_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the raw smart counters of every snapshot."""
    return raw_counter_sum(read_table(spark, base, "drive_days"))


def drive_smart_failure_signals(spark: SparkSession, base: str) -> DataFrame:
    """Which error counters warn of failure."""
    return failure_signals(read_table(spark, base, "drive_days"))


DRIVE_FAILED_SERIALS_SQL = """
SELECT serial_number, arg_min(model, date) AS model, MIN(date) AS failure_date
FROM drive_days WHERE failure = 1 GROUP BY serial_number
"""

DRIVE_CAPACITY_BY_MODEL_SQL = """
SELECT model, MIN(capacity_bytes) / 1073741824.0 AS min_GB, MAX(capacity_bytes) / 1073741824.0 AS max_GB
FROM drive_days GROUP BY model ORDER BY max_GB DESC, model
"""

DRIVE_MODELS_MIXED_CAPACITY_SQL = """
SELECT model, MIN(capacity_bytes) / 1073741824.0 AS min_GB, MAX(capacity_bytes) / 1073741824.0 AS max_GB
FROM drive_days GROUP BY model HAVING MIN(capacity_bytes) <> MAX(capacity_bytes)
"""

DRIVE_FAILURE_RATE_SQL = """
SELECT model, COUNT(*) AS drive_days, COUNT(*) FILTER (WHERE failure = 1) AS failures,
       (COUNT(*) FILTER (WHERE failure = 1))::DOUBLE / COUNT(*) AS failure_rate
FROM drive_days GROUP BY model HAVING COUNT(*) FILTER (WHERE failure = 1) > 0
ORDER BY failure_rate DESC, model
"""

DRIVE_FAILURE_COUNTS_ALL_MODELS_SQL = """
SELECT model, COUNT(*) AS drive_days, COUNT(*) FILTER (WHERE failure = 1) AS failures,
       (COUNT(*) FILTER (WHERE failure = 1))::DOUBLE / COUNT(*) AS failure_rate
FROM drive_days GROUP BY model
"""

DRIVE_FAILURE_RATE_BY_CAPACITY_SQL = """
SELECT model, capacity_bytes / 1073741824.0 AS capacity_GB, COUNT(*) AS drive_days,
       COUNT(*) FILTER (WHERE failure = 1) AS failures,
       (COUNT(*) FILTER (WHERE failure = 1))::DOUBLE / COUNT(*) AS failure_rate
FROM drive_days GROUP BY model, capacity_bytes
"""

DRIVE_DAYS_TYPED_SQL = """
SELECT date, serial_number, model, capacity_bytes, failure,
       TRY_CAST(smart_1_normalized AS BIGINT) AS smart_1_normalized,
       TRY_CAST(smart_1_raw AS BIGINT) AS smart_1_raw, TRY_CAST(smart_5_raw AS BIGINT) AS smart_5_raw,
       TRY_CAST(smart_9_raw AS BIGINT) AS smart_9_raw, TRY_CAST(smart_12_raw AS BIGINT) AS smart_12_raw,
       TRY_CAST(smart_187_raw AS BIGINT) AS smart_187_raw, TRY_CAST(smart_194_raw AS BIGINT) AS smart_194_raw,
       TRY_CAST(smart_197_raw AS BIGINT) AS smart_197_raw, TRY_CAST(smart_198_raw AS BIGINT) AS smart_198_raw,
       TRY_CAST(smart_241_raw AS BIGINT) AS smart_241_raw, TRY_CAST(smart_242_raw AS BIGINT) AS smart_242_raw
FROM drive_days
"""

DRIVE_FIRST_SEEN_SQL = """
SELECT serial_number, MIN(date) AS first_date, MAX(date) AS last_date,
       arg_min(model, date) AS model, arg_min(capacity_bytes, date) AS capacity_bytes,
       COUNT(DISTINCT date) AS days_reported
FROM drive_days GROUP BY serial_number
"""

DRIVE_SMART_ROW_SUM_SQL = """
SELECT date, serial_number,
       CAST(smart_1_raw AS BIGINT) + CAST(smart_5_raw AS BIGINT) + CAST(smart_9_raw AS BIGINT)
     + CAST(smart_12_raw AS BIGINT) + CAST(smart_187_raw AS BIGINT) + CAST(smart_194_raw AS BIGINT)
     + CAST(smart_197_raw AS BIGINT) + CAST(smart_198_raw AS BIGINT) + CAST(smart_241_raw AS BIGINT)
     + CAST(smart_242_raw AS BIGINT) AS smart_raw_sum
FROM drive_days
"""

DRIVE_SMART_FAILURE_SIGNALS_SQL = """
WITH latest AS (SELECT * FROM drive_days
                QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY date DESC) = 1),
v AS (SELECT failure, unnest(['smart_5_raw', 'smart_187_raw', 'smart_197_raw', 'smart_198_raw']) AS counter,
             unnest([smart_5_raw, smart_187_raw, smart_197_raw, smart_198_raw]) AS x FROM latest)
SELECT counter,
       COUNT(x) FILTER (WHERE failure = 1) AS failed_drives,
       AVG(CAST(x > 0 AS INTEGER)) FILTER (WHERE failure = 1) AS failed_share,
       COUNT(x) FILTER (WHERE failure <> 1) AS surviving_drives,
       AVG(CAST(x > 0 AS INTEGER)) FILTER (WHERE failure <> 1) AS surviving_share
FROM v GROUP BY counter
"""


def drive_counters_before_failure(spark: SparkSession, base: str) -> DataFrame:
    """Counters of failed drives a week before they failed."""
    return counters_before_failure(read_table(spark, base, "drive_days"))


def drive_survival(spark: SparkSession, base: str) -> DataFrame:
    """Survival of each model's drives by age in days."""
    return survival_by_age(read_table(spark, base, "drive_days"))


def drive_failure_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Risk of each drive running on 1 March 2019 to fail within 30 days."""
    return failure_forecast(read_table(spark, base, "drive_days"), date(2019, 3, 1))


DRIVE_COUNTERS_BEFORE_FAILURE_SQL = """
WITH days AS (SELECT DISTINCT * FROM drive_days),
f AS (SELECT DISTINCT serial_number, date AS failed_on, model FROM days WHERE failure = 1)
SELECT f.serial_number, f.failed_on, f.model, d.date AS seen_on, d.smart_1_normalized, d.smart_1_raw, d.smart_5_raw,
       d.smart_9_raw, d.smart_12_raw, d.smart_187_raw, d.smart_194_raw, d.smart_197_raw, d.smart_198_raw,
       d.smart_241_raw, d.smart_242_raw
FROM f ASOF LEFT JOIN days d ON f.serial_number = d.serial_number AND f.failed_on - 7 >= d.date
"""

DRIVE_SURVIVAL_SQL = """
WITH d AS (
  SELECT serial_number, arg_max(model, date) AS model, arg_max(failure, date) = 1 AS failed,
         CAST(min(floor(smart_9_raw / 24)) AS BIGINT) AS youngest, CAST(max(floor(smart_9_raw / 24)) AS BIGINT) AS oldest
  FROM drive_days GROUP BY serial_number HAVING max(smart_9_raw) IS NOT NULL),
f AS (SELECT model, oldest AS age_days, COUNT(*) AS failures FROM d WHERE failed GROUP BY ALL),
r AS (
  SELECT f.model, age_days, COUNT(*) AS at_risk, any_value(failures) AS failures
  FROM f JOIN d ON d.model = f.model AND age_days BETWEEN youngest AND oldest GROUP BY ALL)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY age_days) AS survival FROM r
"""

DRIVE_SILENCE_ALARMS_SQL = """
WITH d AS (SELECT serial_number, date, max(failure) = 1 AS failed FROM drive_days GROUP BY ALL),
n AS (SELECT *, lead(date) OVER (PARTITION BY serial_number ORDER BY date) AS back_date, max(date) OVER () AS latest FROM d)
SELECT serial_number, date AS last_date, date + 8 AS alarm_date, back_date
FROM n WHERE NOT failed AND coalesce(back_date, latest) > date + 7
"""
