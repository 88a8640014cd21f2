"""Library opening hours: reading the Windows-1252 file and testing times against hours.

Each library row is expanded into one row per probe time with ``explode``
over the (small, caller-given) probe list, so no join is needed, and the
opening-hours text is tested inside the JVM with ``regexp_extract_all`` and
``exists``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.clock import utc_minute_of_day, utc_weekday
from tablecraft.functions.ranges import open_in_hours
from tablecraft.sources.files import all_strings, read_cp1252_csv
from tablecraft.tables import read_table

# Weekday columns, Monday first; there is no Sunday column (Sunday is closed).
DAY_COLUMNS = ["Opening_Hours_Monday", "Opening_Hours_Tuesday", "Opening_Hours_Wednesday",
               "Opening_Hours_Thursday", "Opening_Hours_Friday", "Opening_Hours_Saturday"]

LIBRARY_COLUMNS = ["Council_ID", "Name", *DAY_COLUMNS, "Address1", "Town", "Postcode",
                   "Telephone", "Email"]

DEFAULT_PROBES = ["2019-03-04 09:00:00", "2019-03-04 12:00:59", "2019-03-06 12:01:00",
                  "2019-03-09 15:00:00", "2019-03-10 10:00:00"]

SUNDAY = 6


def _utc_instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def open_at(libraries: DataFrame, probes: Sequence[str] = DEFAULT_PROBES,
            first_only: bool = False) -> DataFrame:
    """For each library and each probe (UTC), whether the library is open then."""
    probe_values = F.array(*[F.lit(_utc_instant(p)) for p in probes])
    rows = libraries.select("Council_ID", "Name", *DAY_COLUMNS, F.explode(probe_values).alias("probe"))
    weekday = utc_weekday("probe")
    hours = F.get(F.array(*[F.col(c) for c in DAY_COLUMNS]), weekday)
    opened = F.when(weekday == SUNDAY, F.lit(False)).otherwise(
        open_in_hours(hours, utc_minute_of_day("probe"), first_only)
    )
    return rows.select("Council_ID", "Name", "probe", opened.alias("opened"))


# SQL-bodied function with the same rule as ``open_in_hours``; Spark inlines
# it into the plan, so SQL callers get JVM evaluation too.
OPEN_IN_HOURS_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION open_in_hours(hours STRING, minute INT) RETURNS BOOLEAN
RETURN CASE WHEN hours IS NULL THEN NULL
            WHEN lower(trim(hours)) = 'closed' THEN FALSE
            ELSE exists(regexp_extract_all(hours, '([0-9]{2}):([0-9]{2})-([0-9]{2}):([0-9]{2})', 0),
                        r -> int(substr(r, 1, 2)) <= 23 AND int(substr(r, 4, 2)) <= 59
                             AND int(substr(r, 7, 2)) <= 23 AND int(substr(r, 10, 2)) <= 59
                             AND int(substr(r, 1, 2)) * 60 + int(substr(r, 4, 2)) <= minute
                             AND minute <= int(substr(r, 7, 2)) * 60 + int(substr(r, 10, 2)))
       END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``open_in_hours(hours, minute)`` for SQL in this session."""
    spark.sql(OPEN_IN_HOURS_FUNCTION)


def open_at_sql(spark: SparkSession, libraries: DataFrame, probes: Sequence[str] = DEFAULT_PROBES) -> DataFrame:
    """The open-at report written in SQL with the registered function."""
    register_sql_functions(spark)
    probe_list = ", ".join(f"TIMESTAMP '{p}+00:00'" for p in probes)
    days = ", ".join(DAY_COLUMNS)
    return spark.sql(
        "SELECT Council_ID, Name, probe, "
        "CASE WHEN weekday(date_from_unix_date(CAST(floor(unix_micros(probe) / 86400000000) AS INT))) = 6 "
        "THEN FALSE ELSE open_in_hours("
        f"get(array({days}), weekday(date_from_unix_date(CAST(floor(unix_micros(probe) / 86400000000) AS INT)))), "
        "CAST(floor(pmod(unix_micros(probe), 86400000000) / 60000000) AS INT)) END AS opened "
        f"FROM {{libraries}} LATERAL VIEW explode(array({probe_list})) p AS probe",
        libraries=libraries,
    )


def read_library_hours(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed Windows-1252 opening-hours CSV, every column as text."""
    return read_cp1252_csv(spark, path, all_strings(LIBRARY_COLUMNS), header=True, multiline=True)


def library_open_at(spark: SparkSession, base: str) -> DataFrame:
    """Whether each library is open at each default probe time."""
    return open_at(read_table(spark, base, "library_hours"))


# Minutes that a day's opening-hours text covers; time in several ranges counts once.
OPEN_MINUTES_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION open_minutes(hours STRING) RETURNS INT
RETURN aggregate(
  array_sort(transform(
    filter(regexp_extract_all(hours, '([0-9]{2}):([0-9]{2})-([0-9]{2}):([0-9]{2})', 0),
           r -> int(substr(r, 1, 2)) <= 23 AND int(substr(r, 4, 2)) <= 59
                AND int(substr(r, 7, 2)) <= 23 AND int(substr(r, 10, 2)) <= 59
                AND substr(r, 1, 5) < substr(r, 7, 5)),
    r -> struct(int(substr(r, 1, 2)) * 60 + int(substr(r, 4, 2)) AS opens,
                int(substr(r, 7, 2)) * 60 + int(substr(r, 10, 2)) AS closes))),
  struct(0 AS minutes, 0 AS reached),
  (day, r) -> struct(day.minutes + greatest(0, r.closes - greatest(r.opens, day.reached)) AS minutes,
                     greatest(r.closes, day.reached) AS reached),
  day -> day.minutes)
"""


def weekly_hours(libraries: DataFrame) -> DataFrame:
    """Minutes each library is open a week, and its open and unknown days, asked in SQL.

    The function ``open_minutes`` stays callable by name in the session's SQL.
    """
    spark = libraries.sparkSession
    spark.sql(OPEN_MINUTES_FUNCTION)
    days = ", ".join(f"open_minutes({c})" for c in DAY_COLUMNS)
    return spark.sql(f"""
        SELECT Council_ID, Name,
               aggregate(days, 0, (sum, minutes) -> sum + coalesce(minutes, 0)) AS weekly_minutes,
               size(filter(days, minutes -> minutes > 0)) AS open_days,
               size(filter(days, minutes -> minutes IS NULL)) AS unknown_days
        FROM (SELECT Council_ID, Name, array({days}) AS days FROM {{libraries}})""", libraries=libraries)


def library_weekly_hours(spark: SparkSession, base: str) -> DataFrame:
    """Weekly opening time of every library."""
    return weekly_hours(read_table(spark, base, "library_hours"))


LIBRARY_OPEN_AT_SQL = """
WITH probes AS (
  SELECT CAST(p AS TIMESTAMP) AS probe
  FROM (VALUES ('2019-03-04 09:00:00'), ('2019-03-04 12:00:59'), ('2019-03-06 12:01:00'),
               ('2019-03-09 15:00:00'), ('2019-03-10 10:00:00')) v(p)),
x AS (
  SELECT l.Council_ID, l.Name, p.probe, isodow(p.probe) AS dow,
         hour(p.probe) * 60 + minute(p.probe) AS m,
         CASE isodow(p.probe) WHEN 1 THEN Opening_Hours_Monday WHEN 2 THEN Opening_Hours_Tuesday
              WHEN 3 THEN Opening_Hours_Wednesday WHEN 4 THEN Opening_Hours_Thursday
              WHEN 5 THEN Opening_Hours_Friday WHEN 6 THEN Opening_Hours_Saturday END AS hours
  FROM library_hours l, probes p)
SELECT Council_ID, Name, probe,
       CASE WHEN dow = 7 THEN FALSE
            WHEN hours IS NULL THEN NULL
            WHEN lower(trim(hours)) = 'closed' THEN FALSE
            ELSE COALESCE(list_bool_or(list_transform(
                   regexp_extract_all(hours, '[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}'),
                   lambda r: CAST(substr(r, 1, 2) AS INT) <= 23 AND CAST(substr(r, 4, 2) AS INT) <= 59
                        AND CAST(substr(r, 7, 2) AS INT) <= 23 AND CAST(substr(r, 10, 2) AS INT) <= 59
                        AND CAST(substr(r, 1, 2) AS INT) * 60 + CAST(substr(r, 4, 2) AS INT) <= m
                        AND m <= CAST(substr(r, 7, 2) AS INT) * 60 + CAST(substr(r, 10, 2) AS INT))), FALSE)
       END AS opened
FROM x
"""
