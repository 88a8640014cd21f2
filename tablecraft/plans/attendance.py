"""Daily school attendance: unifying file layouts, yearly enrollment and absenteeism.

``school_attendance`` arrives in three layouts: ``yyyyMMdd`` dates with a
``schoolYear`` text (``20062007``), ``MM/dd/yyyy`` dates in the school years
starting 2015-2017, and a newest layout without a school year (2018).

Reports that never look at the date only need the school year, which one
expression derives in the same scan, so they read the table once.  Two-level
statistics (per school and year, then per year or per school) run as two
grouped aggregates; the first is partially combined on the map side, so the
second shuffle carries one row per school, year and partition at most.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tablecraft.functions.udfs import add_counts, register
from tablecraft.operators.metrics import gap_to_peak, ratio_of_period_stats
from tablecraft.operators.ranking import ranked_lists
from tablecraft.operators.shape import append_by_name, content_sample
from tablecraft.sources import jdbc
from tablecraft.sources.files import all_strings, read_delimited
from tablecraft.sources.sinks import write_parquet
from tablecraft.tables import fresh_folder, read_table

# School years (by starting year) whose files write dates as MM/dd/yyyy.
SLASH_DATE_YEARS = ["2015", "2016", "2017"]
# Starting year of the newest layout, which has no school-year column.
NEWEST_LAYOUT_YEAR = 2018

@dataclass(frozen=True)
class Layout:
    """One delivery layout: which rows belong to it, its date pattern and school year."""

    name: str
    rows: Callable[[], Column]
    date_pattern: str
    school_year: Callable[[], Column]


def _start_year() -> Column:
    return F.substring("schoolYear", 1, 4)


def _start_year_int() -> Column:
    return _start_year().try_cast("int")


# How dates of each pattern are written; the parser alone would also read a sign and a longer year.
_DIGITS = {"yyyyMMdd": r"^[0-9]{8}\z", "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"}

LAYOUTS = [
    Layout("newest", lambda: F.col("schoolYear").isNull(), "yyyyMMdd",
           lambda: F.lit(NEWEST_LAYOUT_YEAR)),
    Layout("slash-dates", lambda: _start_year().isin(SLASH_DATE_YEARS), "MM/dd/yyyy",
           _start_year_int),
    Layout("compact-dates",
           lambda: F.col("schoolYear").isNotNull() & ~_start_year().isin(SLASH_DATE_YEARS),
           "yyyyMMdd", _start_year_int),
]


def school_year() -> Column:
    """Integer school year (its starting year) of a row in any layout."""
    return F.when(F.col("schoolYear").isNull(), F.lit(NEWEST_LAYOUT_YEAR)).otherwise(
        _start_year().try_cast("int")
    )


def conform_layout(raw: DataFrame, layout: Layout, select_rows: bool = True) -> DataFrame:
    """Rows of one layout with the date parsed by its own pattern, cast to target types.

    ``select_rows`` keeps only the rows that belong to the layout, for a table
    mixing layouts; a file set holding one layout passes ``False``.
    """
    if "schoolYear" not in raw.columns:
        raw = raw.withColumn("schoolYear", F.lit(None).cast("string"))
    rows = raw.where(layout.rows()) if select_rows else raw
    return rows.select(
        F.col("schoolId").cast("string").alias("schoolId"),
        F.when(F.col("date").rlike(_DIGITS[layout.date_pattern]), F.try_to_date("date", layout.date_pattern)).alias("date"),
        layout.school_year().cast("int").alias("schoolYear"),
        *[F.col(c).try_cast("int").alias(c) for c in ("enrolled", "present", "absent", "released")],
    )


def unify_layouts(frames: Mapping[str, DataFrame], layouts: list[Layout] = LAYOUTS,
                  select_rows: bool = True) -> DataFrame:
    """Conform each layout's rows and append them by column name.

    ``frames`` maps a layout name to its raw rows; when every layout comes
    from the same table, pass that table under each name.
    """
    parts = [conform_layout(frames[layout.name], layout, select_rows) for layout in layouts
             if layout.name in frames]
    return append_by_name(*parts)


# Columns of the delivered attendance files, by layout (the newest has no school year).
LAYOUT_COLUMNS = {
    "compact-dates": ["schoolId", "date", "schoolYear", "enrolled", "present", "absent", "released"],
    "slash-dates": ["schoolId", "date", "schoolYear", "enrolled", "present", "absent", "released"],
    "newest": ["schoolId", "date", "enrolled", "present", "absent", "released"],
}


def load_attendance_files(spark: SparkSession, globs: Mapping[str, str]) -> DataFrame:
    """Read headed CSV file sets, one per layout (``{layout name: path or glob}``), and unify them.

    Each file set is read once with its layout's declared columns as text,
    then parsed and cast by its layout and appended by name.
    """
    frames = {name: read_delimited(spark, path, all_strings(LAYOUT_COLUMNS[name]), header=True)
              for name, path in globs.items()}
    return unify_layouts(frames, select_rows=False)


def with_school_year(raw: DataFrame) -> DataFrame:
    """Rows with the integer school year, keeping only the columns reports use.

    A unified table has that year already.
    """
    unified = raw.schema["schoolYear"].dataType == IntegerType()
    year = F.col("schoolYear") if unified else school_year()
    return raw.select("schoolId", year.alias("schoolYear"), "enrolled", "present", "absent")


def means_by_school_year(raw: DataFrame) -> DataFrame:
    """Mean enrolled, present and absent pupils per school and school year."""
    return with_school_year(raw).groupBy("schoolId", "schoolYear").agg(
        F.avg("enrolled").alias("avg_enrolled"), F.avg("present").alias("avg_present"),
        F.avg("absent").alias("avg_absent"),
    )


def enrollment_by_year(raw: DataFrame) -> DataFrame:
    """Per school year, the floor of the sum over schools of their mean daily enrollment."""
    per_school = with_school_year(raw).groupBy("schoolId", "schoolYear").agg(
        F.avg("enrolled").alias("mean_enrolled")
    )
    return per_school.groupBy("schoolYear").agg(
        # Ten means of 0.1 add up to a little under 1; that noise must not cost a pupil.
        F.floor(F.round(F.sum("mean_enrolled"), 6)).cast("bigint").alias("enrolled")
    )


def extremes_by_school_year(raw: DataFrame) -> DataFrame:
    """Highest daily enrollment and lowest daily absence per school and year."""
    return with_school_year(raw).groupBy("schoolId", "schoolYear").agg(
        F.max("enrolled").alias("max_enrolled"), F.min("absent").alias("min_absent")
    )


def absenteeism(raw: DataFrame, min_enrolled: float = 10) -> DataFrame:
    """Mean yearly absence as a percentage of mean yearly peak enrollment, per school.

    Only schools averaging more than ``min_enrolled`` pupils are kept.
    """
    return ratio_of_period_stats(
        with_school_year(raw), "schoolId", "schoolYear", F.avg("absent"), F.max("enrolled"),
        ("avg_absent", "avg_enrolled", "absent_pct"), min_enrolled,
    ).select("schoolId", "avg_enrolled", "avg_absent", "absent_pct")


def absenteeism_rankings(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` schools with the lowest and the ``k`` with the highest absenteeism."""
    cand = absenteeism(raw).where(F.col("absent_pct").isNotNull())
    lists = {
        "lowest": [F.col("absent_pct").asc(), F.col("avg_enrolled").asc(), F.col("schoolId").asc()],
        "highest": [F.col("absent_pct").desc(), F.col("avg_enrolled").asc(), F.col("schoolId").asc()],
    }
    ranked = ranked_lists(cand, lists, k, group_col="rank_group", rank_col="rank")
    return ranked.select("rank_group", "rank", "schoolId", "avg_enrolled", "absent_pct")


def years_compared(raw: DataFrame, year1: int, year2: int) -> DataFrame:
    """Mean daily enrollment per school in two school years side by side.

    One aggregate with conditional means replaces a full outer join of two
    per-year tables.  The filter is also stated on the raw text column so it
    reaches the Parquet scan; the newest year has rows with and without a text.
    """
    def raw_rows_of(year: int) -> Column:
        named = F.col("schoolYear").startswith(str(year))
        return named | F.col("schoolYear").isNull() if year == NEWEST_LAYOUT_YEAR else named

    rows = with_school_year(raw.where(raw_rows_of(year1) | raw_rows_of(year2)))
    rows = rows.where(F.col("schoolYear").isin(year1, year2))
    return rows.groupBy("schoolId").agg(
        F.avg(F.when(F.col("schoolYear") == year1, F.col("enrolled"))).alias("enrolled_y1"),
        F.avg(F.when(F.col("schoolYear") == year2, F.col("enrolled"))).alias("enrolled_y2"),
    )


def register_udfs(spark: SparkSession) -> None:
    """Make ``add_counts`` callable from SQL."""
    register(spark)


def accounted_pupils(raw: DataFrame) -> DataFrame:
    """Present plus absent plus released pupils per row, through the typed UDF."""
    return raw.select("schoolId", "date", "enrolled",
                      add_counts("present", "absent", "released").alias("accounted"))


def export_attendance(unified: DataFrame, url: str, table: str,
                      properties: Mapping[str, str] | None = None, partitions: int = 8) -> DataFrame:
    """Replace a database table with the unified attendance; returns the table read back."""
    jdbc.write_table(unified, url, table, properties, mode="overwrite", partitions=partitions)
    return jdbc.read_table(unified.sparkSession, url, table, properties)


def statistics_report(unified: DataFrame) -> DataFrame:
    """Four attendance reports in one long table, all computed from ``unified``.

    ``report`` names the report, ``measure`` its value column and ``value`` the
    number; ``schoolId`` and ``schoolYear`` are null where a report has none.
    """
    reports = {
        "attendance_means_by_school_year": means_by_school_year(unified),
        "enrollment_gap_to_peak": gap_to_peak(enrollment_by_year(unified), "enrolled", "delta"),
        "attendance_extremes_by_school_year": extremes_by_school_year(unified),
        "absenteeism_by_school": absenteeism(unified),
    }

    def long(name: str, report: DataFrame) -> DataFrame:
        keys = {"schoolId": "string", "schoolYear": "int"}
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in report.columns if c not in keys]
        own = [(F.col(k) if k in report.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()]
        return report.select(F.lit(name).alias("report"), *own, F.inline(F.array(*measures)))

    return append_by_name(*(long(name, report) for name, report in reports.items()))


# --- jobs over a folder of tables -------------------------------------------------


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "school_attendance")


def attendance_unified(spark: SparkSession, base: str) -> DataFrame:
    """Daily attendance of all layouts in one typed table."""
    raw = _raw(spark, base)
    return unify_layouts({layout.name: raw for layout in LAYOUTS})


def attendance_means_by_school_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean attendance figures per school and school year."""
    return means_by_school_year(_raw(spark, base))


def enrollment_per_year(spark: SparkSession, base: str) -> DataFrame:
    """District enrollment per school year."""
    return enrollment_by_year(_raw(spark, base))


def enrollment_gap_to_peak(spark: SparkSession, base: str) -> DataFrame:
    """District enrollment per school year and its shortfall from the peak year."""
    return gap_to_peak(enrollment_by_year(_raw(spark, base)), "enrolled", "delta")


def peak_enrollment_year(spark: SparkSession, base: str) -> DataFrame:
    """The school year with the highest district enrollment (earliest on ties)."""
    return enrollment_by_year(_raw(spark, base)).orderBy(
        F.col("enrolled").desc(), F.col("schoolYear").asc()).limit(1)


def attendance_extremes_by_school_year(spark: SparkSession, base: str) -> DataFrame:
    """Highest enrollment and lowest absence per school and year."""
    return extremes_by_school_year(_raw(spark, base))


def absenteeism_by_school(spark: SparkSession, base: str) -> DataFrame:
    """Absenteeism percentage per school averaging more than ten pupils."""
    return absenteeism(_raw(spark, base))


def absenteeism_extremes(spark: SparkSession, base: str) -> DataFrame:
    """The five schools with the lowest and the five with the highest absenteeism."""
    return absenteeism_rankings(_raw(spark, base))


def distinct_schools(spark: SparkSession, base: str) -> DataFrame:
    """The schools that report attendance."""
    return _raw(spark, base).select("schoolId").distinct()


def attendance_years_compared(spark: SparkSession, base: str, year1: int = 2010,
                              year2: int = 2016) -> DataFrame:
    """Mean daily enrollment per school in two school years side by side."""
    return years_compared(_raw(spark, base), year1, year2)


def attendance_sample_half(spark: SparkSession, base: str, fraction: float = 0.5,
                           seed: int = 42) -> DataFrame:
    """A repeatable content-hash sample of the unified attendance rows."""
    return content_sample(attendance_unified(spark, base), fraction, seed)


def attendance_udf_total(spark: SparkSession, base: str) -> DataFrame:
    """Pupils accounted for per attendance row, next to enrollment."""
    return accounted_pupils(_raw(spark, base))


def school_statistics_report(spark: SparkSession, base: str) -> DataFrame:
    """All attendance statistics of the district; the unified table is written once for all of them."""
    prepared = fresh_folder(spark, "attendance")
    write_parquet(attendance_unified(spark, base), prepared)
    return statistics_report(spark.read.parquet(prepared))


_YEAR_SQL = ("CASE WHEN schoolYear IS NULL THEN 2018 "
             "ELSE TRY_CAST(substr(schoolYear, 1, 4) AS INTEGER) END")

ATTENDANCE_UNIFIED_SQL = f"""
SELECT schoolId,
       CAST(CASE WHEN schoolYear IS NOT NULL AND substr(schoolYear, 1, 4) IN ('2015', '2016', '2017')
                 THEN CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                           THEN try_strptime(date, '%m/%d/%Y') END
                 ELSE CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime(date, '%Y%m%d') END
            END AS DATE) AS date,
       {_YEAR_SQL} AS schoolYear, enrolled, present, absent, released
FROM school_attendance
"""

ATTENDANCE_MEANS_BY_SCHOOL_YEAR_SQL = f"""
SELECT schoolId, {_YEAR_SQL} AS schoolYear, AVG(enrolled) AS avg_enrolled,
       AVG(present) AS avg_present, AVG(absent) AS avg_absent
FROM school_attendance GROUP BY 1, 2
"""

ENROLLMENT_PER_YEAR_SQL = f"""
SELECT schoolYear, CAST(floor(SUM(m)) AS BIGINT) AS enrolled FROM (
  SELECT schoolId, {_YEAR_SQL} AS schoolYear, AVG(enrolled) AS m FROM school_attendance GROUP BY 1, 2)
GROUP BY schoolYear
"""

ENROLLMENT_GAP_TO_PEAK_SQL = (
    "SELECT schoolYear, enrolled, MAX(enrolled) OVER () - enrolled AS delta FROM ("
    + ENROLLMENT_PER_YEAR_SQL + ")"
)

PEAK_ENROLLMENT_YEAR_SQL = (
    "SELECT schoolYear, enrolled FROM (" + ENROLLMENT_PER_YEAR_SQL + ") "
    "ORDER BY enrolled DESC, schoolYear ASC LIMIT 1"
)

ATTENDANCE_EXTREMES_BY_SCHOOL_YEAR_SQL = f"""
SELECT schoolId, {_YEAR_SQL} AS schoolYear, MAX(enrolled) AS max_enrolled, MIN(absent) AS min_absent
FROM school_attendance GROUP BY 1, 2
"""

ABSENTEEISM_BY_SCHOOL_SQL = f"""
SELECT schoolId, avg_enrolled, avg_absent, avg_absent / avg_enrolled * 100 AS absent_pct FROM (
  SELECT schoolId, AVG(peak) AS avg_enrolled, AVG(mean_absent) AS avg_absent FROM (
    SELECT schoolId, {_YEAR_SQL} AS y, MAX(enrolled) AS peak, AVG(absent) AS mean_absent
    FROM school_attendance GROUP BY 1, 2)
  GROUP BY schoolId)
WHERE avg_enrolled > 10
"""

ABSENTEEISM_EXTREMES_SQL = f"""
WITH c AS (SELECT * FROM ({ABSENTEEISM_BY_SCHOOL_SQL}) WHERE absent_pct IS NOT NULL)
SELECT * FROM (
  SELECT 'lowest' AS rank_group,
         CAST(ROW_NUMBER() OVER (ORDER BY absent_pct ASC, avg_enrolled ASC, schoolId ASC) AS INTEGER) AS rank,
         schoolId, avg_enrolled, absent_pct FROM c)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'highest' AS rank_group,
         CAST(ROW_NUMBER() OVER (ORDER BY absent_pct DESC, avg_enrolled ASC, schoolId ASC) AS INTEGER) AS rank,
         schoolId, avg_enrolled, absent_pct FROM c)
WHERE rank <= 5
"""

DISTINCT_SCHOOLS_SQL = "SELECT DISTINCT schoolId FROM school_attendance"

ATTENDANCE_YEARS_COMPARED_SQL = f"""
SELECT schoolId, AVG(enrolled) FILTER (WHERE y = 2010) AS enrolled_y1,
       AVG(enrolled) FILTER (WHERE y = 2016) AS enrolled_y2
FROM (SELECT schoolId, {_YEAR_SQL} AS y, enrolled FROM school_attendance) WHERE y IN (2010, 2016)
GROUP BY schoolId
"""

ATTENDANCE_UDF_TOTAL_SQL = """
SELECT schoolId, date, enrolled, CAST(present + absent + released AS INTEGER) AS accounted
FROM school_attendance
"""

SCHOOL_STATISTICS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, {school} AS schoolId, {year} AS schoolYear, '{measure}' AS measure, "
    f"CAST({measure} AS DOUBLE) AS value FROM ({sql})"
    for report, school, year, measures, sql in (
        ("attendance_means_by_school_year", "schoolId", "schoolYear", ("avg_enrolled", "avg_present", "avg_absent"),
         ATTENDANCE_MEANS_BY_SCHOOL_YEAR_SQL),
        ("enrollment_gap_to_peak", "NULL", "schoolYear", ("enrolled", "delta"), ENROLLMENT_GAP_TO_PEAK_SQL),
        ("attendance_extremes_by_school_year", "schoolId", "schoolYear", ("max_enrolled", "min_absent"),
         ATTENDANCE_EXTREMES_BY_SCHOOL_YEAR_SQL),
        ("absenteeism_by_school", "schoolId", "NULL", ("avg_enrolled", "avg_absent", "absent_pct"), ABSENTEEISM_BY_SCHOOL_SQL),
    )
    for measure in measures
)
