"""Food-premises registries of two counties and their health inspections.

County A delivers a flat registry (``registry_flat``), county B nested
documents (``registry_nested``).  Each is conformed to one canonical
premises schema by a declarative column mapping (a single ``select``, so
Catalyst prunes unused source columns and nested fields at the scan) and
the two are appended by name.  Inspection reports aggregate inspections per
premises id *before* joining the registry, so the join sees one row per id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tablecraft.functions.clock import utc_date
from tablecraft.functions.text import concat_key, split_item
from tablecraft.operators.graph import connected_components
from tablecraft.operators.nested import count_children, flatten_all, nest_children
from tablecraft.operators.ranking import first_per_key
from tablecraft.operators.shape import append_by_name, cached, conform
from tablecraft.operators.similar import similar_sets
from tablecraft.sources import jdbc
from tablecraft.sources.files import read_delimited, read_json, read_xml
from tablecraft.sources.sinks import write_parquet
from tablecraft.tables import fresh_folder, kept, read_table

COUNTY_A, COUNTY_B = "Alder", "Brook"

REGISTRY_SCHEMA = StructType([
    StructField("OBJECTID", LongType()), StructField("HSISID", LongType()),
    StructField("NAME", StringType()), StructField("ADDRESS1", StringType()),
    StructField("ADDRESS2", StringType()), StructField("CITY", StringType()),
    StructField("STATE", StringType()), StructField("POSTALCODE", StringType()),
    StructField("PHONENUMBER", StringType()), StructField("RESTAURANTOPENDATE", TimestampType()),
    StructField("FACILITYTYPE", StringType()), StructField("PERMITID", LongType()),
    StructField("X", DoubleType()), StructField("Y", DoubleType()),
    StructField("GEOCODESTATUS", StringType()),
])

NESTED_REGISTRY_SCHEMA = (
    "datasetid string, fields struct<closing_date: string, est_group_desc: string, "
    "geolocation: array<double>, hours_of_operation: string, id: string, insp_freq: bigint, "
    "opening_date: string, premise_address1: string, premise_address2: string, premise_city: string, "
    "premise_name: string, premise_phone: string, premise_state: string, premise_zip: string, "
    "risk: bigint, rpt_area_desc: string, seats: bigint, status: string, type_description: string>, "
    "geometry struct<coordinates: array<double>, type: string>, record_timestamp string, recordid string"
)

INSPECTION_FIELDS = ["business_id", "score", "date", "type"]


def _with_id(mapping: dict[str, Column], county: str) -> dict[str, Column]:
    mapping["county"] = F.lit(county)
    mapping["id"] = concat_key("_", mapping["state"], F.lit(county), mapping["datasetId"])
    return mapping


def flat_mapping(county: str) -> dict[str, Column]:
    """Canonical premises columns from the flat registry."""
    return _with_id({
        "datasetId": F.col("HSISID").cast("string"),
        "name": F.col("NAME"), "address1": F.col("ADDRESS1"), "address2": F.col("ADDRESS2"),
        "city": F.col("CITY"), "state": F.col("STATE"), "zip": F.col("POSTALCODE"),
        "tel": F.col("PHONENUMBER"),
        "dateStart": utc_date("RESTAURANTOPENDATE"),
        "dateEnd": F.lit(None).cast("date"),
        "type": F.col("FACILITYTYPE"),
        "geoX": F.col("X"), "geoY": F.col("Y"),
    }, county)


def nested_mapping(county: str) -> dict[str, Column]:
    """Canonical premises columns from the nested registry documents.

    ``geolocation`` holds latitude then longitude; ``type_description`` is
    ``N - Type`` and its second piece is the type.
    """
    f = F.col("fields")
    return _with_id({
        "datasetId": f["id"],
        "name": f["premise_name"], "address1": f["premise_address1"],
        "address2": f["premise_address2"], "city": f["premise_city"],
        "state": f["premise_state"], "zip": f["premise_zip"], "tel": f["premise_phone"],
        "dateStart": F.try_to_date(f["opening_date"], "yyyy-MM-dd"),
        "dateEnd": F.try_to_date(f["closing_date"], "yyyy-MM-dd"),
        "type": split_item(f["type_description"], " - ", 1),
        "geoX": F.get(f["geolocation"], 1), "geoY": F.get(f["geolocation"], 0),
    }, county)


def conform_flat(registry: DataFrame, county: str = COUNTY_A) -> DataFrame:
    """The flat registry in the canonical premises schema, tagged with ``county``."""
    return conform(registry, flat_mapping(county))


def conform_nested(documents: DataFrame, county: str = COUNTY_B) -> DataFrame:
    """The nested registry documents in the canonical premises schema, tagged with ``county``."""
    return conform(documents, nested_mapping(county))


def merge_registries(flat: DataFrame, nested: DataFrame, flat_county: str = COUNTY_A,
                     nested_county: str = COUNTY_B) -> DataFrame:
    """Both registries conformed, then appended by column name (no type widening)."""
    return append_by_name(conform_flat(flat, flat_county), conform_nested(nested, nested_county))


def load_merged_registry(spark: SparkSession, sources: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Entry point: ``{"flat": (path, county), "nested": (path, county)}`` -> canonical table.

    Paths are Parquet locations of the two registries as delivered.
    """
    flat_path, flat_county = sources["flat"]
    nested_path, nested_county = sources["nested"]
    return merge_registries(spark.read.parquet(flat_path), spark.read.parquet(nested_path),
                            flat_county, nested_county)


def load_delivered_registries(spark: SparkSession, flat_csv: str, nested_json: str,
                              flat_county: str = COUNTY_A, nested_county: str = COUNTY_B,
                              multiline_json: bool = False) -> DataFrame:
    """Entry point over the delivered files: county A's headed CSV and county B's JSON documents.

    Both are read with declared schemas (no inference pass), conformed and
    appended by name.  ``multiline_json`` reads documents spanning lines or a
    top-level JSON array.
    """
    flat = read_delimited(spark, flat_csv, REGISTRY_SCHEMA, header=True, multiline=True,
                          timestamp_format="yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]")
    nested = read_json(spark, nested_json, NESTED_REGISTRY_SCHEMA, multiline=multiline_json)
    return merge_registries(flat, nested, flat_county, nested_county)


def counts_by_type(merged: DataFrame) -> DataFrame:
    """Premises per county and facility type (null type is its own group)."""
    return merged.groupBy("county", "type").agg(F.count(F.lit(1)).alias("premises"))


def inspection_documents(registry: DataFrame, inspections: DataFrame) -> DataFrame:
    """Registry rows with at least one inspection, each with the sorted array of them."""
    return nest_children(registry, inspections, "HSISID", "business_id", INSPECTION_FIELDS,
                         ["date", "type", "score"], "inspections", how="inner")


def inspection_counts(registry: DataFrame, inspections: DataFrame) -> DataFrame:
    """Inspections per registry row, 0 when never inspected, most inspected first."""
    counts = count_children(registry, inspections, "HSISID", "business_id", "inspections",
                            ["OBJECTID", "HSISID", "NAME"])
    return counts.orderBy(F.col("inspections").desc(), F.col("OBJECTID"))


def inspected(registry: DataFrame, inspections: DataFrame) -> DataFrame:
    """Registry rows having some inspection, each once (distinct ids, then a semi join)."""
    ids = inspections.select(F.col("business_id").alias("HSISID")).distinct()
    return registry.join(ids, "HSISID", "left_semi").select("OBJECTID", "HSISID", "NAME", "CITY")


def lists_by_business(inspections: DataFrame) -> DataFrame:
    """Per business id: its non-null scores sorted, and its distinct types sorted."""
    return inspections.groupBy("business_id").agg(
        F.sort_array(F.collect_list("score")).alias("scores"),
        F.sort_array(F.collect_set("type")).alias("types"),
    )


def next_due(inspections: DataFrame, months: int = 6) -> DataFrame:
    """Each inspection's date read as ``yyyyMMdd`` and the date ``months`` later (clamped)."""
    parsed = F.when(F.col("date").rlike(r"^[0-9]{8}\z"), F.try_to_date("date", "yyyyMMdd"))
    return inspections.select(
        "business_id", "date", parsed.alias("inspection_date"),
        F.add_months(parsed, months).alias("next_due"),
    )


def inspection_date(text: str = "date") -> Column:
    """An inspection date written ``yyyyMMdd`` or ``yyyy-MM-dd``; null otherwise."""
    c = F.col(text)
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd")),
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd")),
    )


def first_inspections(inspections: DataFrame) -> DataFrame:
    """Each business's earliest inspection, whatever order the rows arrive in.

    Rows are ordered by date (undated rows last), then type and score
    (nulls first), then the raw date text; the smallest row per business is
    kept with one partially aggregated ``min``.
    """
    parsed = inspections.select(
        "business_id", inspection_date().isNull().alias("_undated"),
        inspection_date().alias("inspection_date"), "type", "score", "date",
    )
    first = first_per_key(parsed, ["business_id"], ["_undated", "inspection_date", "type", "score", "date"])
    return first.select("business_id", "inspection_date", "type", "score", "date")


INSPECTIONS_SCHEMA = "business_id bigint, score int, date string, type string"


def read_inspections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Inspections from headed CSV files; dates stay text and are parsed by the reports."""
    return read_delimited(spark, path, INSPECTIONS_SCHEMA, header=True)


def read_registry_xml(spark: SparkSession, path: str, row_tag: str = "premise") -> DataFrame:
    """Read the flat registry delivered as XML, one element per premises row."""
    return read_xml(spark, path, row_tag, REGISTRY_SCHEMA)


def read_inspections_db(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                        partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole inspections table in parallel slices of ``business_id``."""
    return jdbc.read_table(spark, url, table, properties, partition_column="business_id",
                           lower=lower, upper=upper, partitions=partitions)


def with_problems(merged: DataFrame) -> DataFrame:
    """Premises with ``problems``: the names of the checks that a row fails, sorted.

    ``bad_zip``: no postal code of five digits, with four more after a hyphen at
    most; ``duplicate_id``: another row has this id; ``no_id``; ``no_location``:
    a coordinate is missing or zero.
    """
    repeated = merged.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("repeated")).where("repeated and id is not null")
    checks = {
        "bad_zip": ~F.coalesce(F.trim("zip").rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.lit(False)),
        "duplicate_id": F.col("repeated").isNotNull(),
        "no_id": F.col("id").isNull(),
        "no_location": F.coalesce(F.col("geoX") == 0, F.lit(True)) | F.coalesce(F.col("geoY") == 0, F.lit(True)),
    }
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in sorted(checks.items())]))
    return merged.join(repeated, "id", "left").select(*merged.columns, failed.alias("problems"))


def publish_sound_rows(merged: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write sound premises to one table and the others, with their problems, to another.

    Returns what both tables hold, with the problems of each row.
    """
    with cached(with_problems(merged)) as checked:
        sound = F.size("problems") == 0
        write_parquet(checked.where(sound).drop("problems"), clean_path)
        write_parquet(checked.where(~sound), quarantine_path)
    spark = merged.sparkSession
    clean = spark.read.parquet(clean_path).withColumn("problems", F.array().cast("array<string>"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


# The report on overdue inspections, over the two prepared views it names.
OVERDUE_REPORT = """
CREATE OR REPLACE GLOBAL TEMPORARY VIEW overdue_premises AS
WITH latest AS (
  SELECT business_id, max(inspected_on) AS last_inspection
  FROM global_temp.dated_inspections WHERE inspected_on <= DATE'{as_of}' GROUP BY business_id),
due AS (SELECT business_id, last_inspection, add_months(last_inspection, {months}) AS next_due FROM latest)
SELECT HSISID, last_inspection, next_due, datediff(DATE'{as_of}', next_due) AS days_overdue
FROM (SELECT DISTINCT HSISID FROM global_temp.registered_premises) LEFT JOIN due ON business_id = HSISID
WHERE next_due IS NULL OR next_due < DATE'{as_of}'
"""


def overdue_report(registry: DataFrame, inspections: DataFrame, as_of: dt.date = dt.date(2019, 12, 31),
                   months: int = 6) -> DataFrame:
    """Premises whose next inspection was due before ``as_of``, or that never had one.

    Every session of the application can query the report as
    ``global_temp.overdue_premises``.
    """
    registry.select("HSISID").createOrReplaceGlobalTempView("registered_premises")
    inspections.select("business_id", inspection_date().alias("inspected_on")).createOrReplaceGlobalTempView("dated_inspections")
    registry.sparkSession.sql(OVERDUE_REPORT.format(as_of=as_of.isoformat(), months=int(months)))
    return registry.sparkSession.table("global_temp.overdue_premises")


def registered_twice(registrations: DataFrame) -> DataFrame:
    """Which registrations name the same premises, and the one of them to keep.

    ``registrations`` has ``county`` and ``record``, which name a row, and ``name``,
    ``address1`` and ``city``.  Two match if they share at least 60% of the words in
    either, whatever their order, case and punctuation; matches of matches are the same
    premises too.  The registration with the smallest county, then record, is kept.

    Registrations with equal words are compared once, as one set.
    """
    text = F.lower(F.concat_ws(" ", "name", "address1", "city"))
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{Nd}]+"), "")))
    rows = registrations.select("county", "record", words.alias("members"))
    sets = kept(rows.where(F.size("members") > 0).select("members").distinct().withColumn("id", F.monotonically_increasing_id()), "word-sets")
    same = connected_components(similar_sets(sets))
    grouped = sets.join(same, sets["id"] == same["node"], "left").select("members", F.coalesce("component", "id").alias("premises"))
    # A registration without words is premises of its own.
    placed = rows.join(grouped, "members", "left").withColumn("alone", F.when(F.col("premises").isNull(), F.struct("county", "record")))
    one = placed.groupBy("premises", "alone").agg(F.min(F.struct("county", "record")).alias("keep"), F.count(F.lit(1)).alias("registrations"))
    joined = placed.alias("r").join(one.alias("p"), F.col("r.premises").eqNullSafe(F.col("p.premises")) & F.col("r.alone").eqNullSafe(F.col("p.alone")))
    return joined.select("r.county", "r.record", F.col("p.keep.county").alias("premises_county"),
                         F.col("p.keep.record").alias("premises_record"), "p.registrations")


# --- jobs over a folder of tables -------------------------------------------------


def registry_conform_flat(spark: SparkSession, base: str) -> DataFrame:
    """County A's flat registry in the canonical schema."""
    return conform_flat(read_table(spark, base, "registry_flat"))


def registry_conform_nested(spark: SparkSession, base: str) -> DataFrame:
    """County B's nested registry in the canonical schema."""
    return conform_nested(read_table(spark, base, "registry_nested"))


def registry_merged(spark: SparkSession, base: str) -> DataFrame:
    """Both county registries conformed and appended by name."""
    return load_merged_registry(spark, {
        "flat": (f"{base}/registry_flat.parquet", COUNTY_A),
        "nested": (f"{base}/registry_nested.parquet", COUNTY_B),
    })


def registry_counts_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Premises per county and facility type across both registries."""
    return counts_by_type(registry_merged(spark, base))


def registry_flatten_all(spark: SparkSession, base: str) -> DataFrame:
    """The nested registry documents flattened completely."""
    return flatten_all(read_table(spark, base, "registry_nested"))


def restaurant_inspection_docs(spark: SparkSession, base: str) -> DataFrame:
    """Inspected registry rows, each with the sorted array of its inspections."""
    return inspection_documents(read_table(spark, base, "registry_flat"),
                                read_table(spark, base, "inspections"))


def inspection_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Inspections per registry row, zero when never inspected, most first."""
    return inspection_counts(read_table(spark, base, "registry_flat"),
                             read_table(spark, base, "inspections"))


def inspected_premises(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows with at least one inspection, each once."""
    return inspected(read_table(spark, base, "registry_flat"), read_table(spark, base, "inspections"))


def inspection_lists_by_premise(spark: SparkSession, base: str) -> DataFrame:
    """Sorted scores and distinct types per inspected business id."""
    return lists_by_business(read_table(spark, base, "inspections"))


def inspection_next_due(spark: SparkSession, base: str) -> DataFrame:
    """Each inspection's parsed date and the date six months later."""
    return next_due(read_table(spark, base, "inspections"))


def first_inspection_per_premise(spark: SparkSession, base: str) -> DataFrame:
    """Each business's earliest inspection."""
    return first_inspections(read_table(spark, base, "inspections"))


def registry_quality_check(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Publish sound premises, quarantine the others, and list each row's problems."""
    out = out_dir or fresh_folder(spark, "registry")
    checked = publish_sound_rows(registry_merged(spark, base), f"{out}/clean", f"{out}/quarantine")
    return checked.select("county", "datasetId", "id", "problems")


def premises_registered_twice(spark: SparkSession, base: str) -> DataFrame:
    """Registrations of both counties with the premises they belong to."""
    columns = ["name", "address1", "city", "county"]
    flat, nested = flat_mapping(COUNTY_A), nested_mapping(COUNTY_B)
    a = read_table(spark, base, "registry_flat").select(F.col("OBJECTID").cast("string").alias("record"), *[flat[c].alias(c) for c in columns])
    b = read_table(spark, base, "registry_nested").select(F.col("recordid").alias("record"), *[nested[c].alias(c) for c in columns])
    return registered_twice(a.unionByName(b))


def premises_inspection_overdue(spark: SparkSession, base: str) -> DataFrame:
    """Premises with an overdue inspection at the end of 2019."""
    return overdue_report(read_table(spark, base, "registry_flat"), read_table(spark, base, "inspections"))


_CONFORM_FLAT = """
SELECT CAST(HSISID AS VARCHAR) AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2,
       CITY AS city, STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel,
       CAST(RESTAURANTOPENDATE AS DATE) AS dateStart, CAST(NULL AS DATE) AS dateEnd,
       FACILITYTYPE AS type, X AS geoX, Y AS geoY, 'Alder' AS county,
       STATE || '_' || 'Alder' || '_' || CAST(HSISID AS VARCHAR) AS id
FROM registry_flat"""

_CONFORM_NESTED = """
SELECT fields.id AS datasetId, fields.premise_name AS name, fields.premise_address1 AS address1,
       fields.premise_address2 AS address2, fields.premise_city AS city, fields.premise_state AS state,
       fields.premise_zip AS zip, fields.premise_phone AS tel,
       CAST(try_strptime(fields.opening_date, '%Y-%m-%d') AS DATE) AS dateStart,
       CAST(try_strptime(fields.closing_date, '%Y-%m-%d') AS DATE) AS dateEnd,
       string_split(fields.type_description, ' - ')[2] AS type,
       fields.geolocation[2] AS geoX, fields.geolocation[1] AS geoY, 'Brook' AS county,
       fields.premise_state || '_' || 'Brook' || '_' || fields.id AS id
FROM registry_nested"""

REGISTRY_CONFORM_FLAT_SQL = _CONFORM_FLAT
REGISTRY_CONFORM_NESTED_SQL = _CONFORM_NESTED
REGISTRY_MERGED_SQL = _CONFORM_FLAT + "\nUNION ALL BY NAME\n" + _CONFORM_NESTED
REGISTRY_COUNTS_BY_TYPE_SQL = (
    "SELECT county, type, COUNT(*) AS premises FROM (" + REGISTRY_MERGED_SQL + ") GROUP BY county, type"
)

RESTAURANT_INSPECTION_DOCS_SQL = """
WITH docs AS (
  SELECT business_id AS k,
         list({'business_id': business_id, 'score': score, 'date': date, 'type': type}
              ORDER BY date NULLS FIRST, type NULLS FIRST, score NULLS FIRST) AS inspections
  FROM inspections GROUP BY business_id)
SELECT r.*, d.inspections FROM registry_flat r JOIN docs d ON r.HSISID = d.k
"""

INSPECTION_COUNTS_SQL = """
SELECT r.OBJECTID, r.HSISID, r.NAME, COALESCE(c.n, 0) AS inspections
FROM registry_flat r LEFT JOIN (SELECT business_id, COUNT(*) AS n FROM inspections GROUP BY 1) c
  ON r.HSISID = c.business_id
ORDER BY inspections DESC, OBJECTID
"""

INSPECTED_PREMISES_SQL = """
SELECT OBJECTID, HSISID, NAME, CITY FROM registry_flat
WHERE HSISID IN (SELECT business_id FROM inspections)
"""

INSPECTION_LISTS_BY_PREMISE_SQL = """
SELECT business_id,
       COALESCE(list_sort(list(score) FILTER (WHERE score IS NOT NULL)), []) AS scores,
       COALESCE(list_sort(list(DISTINCT type) FILTER (WHERE type IS NOT NULL)), []) AS types
FROM inspections GROUP BY business_id
"""

INSPECTION_NEXT_DUE_SQL = """
WITH p AS (
  SELECT business_id, date,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS inspection_date
  FROM inspections)
SELECT business_id, date, inspection_date, CAST(inspection_date + INTERVAL 6 MONTH AS DATE) AS next_due FROM p
"""

FIRST_INSPECTION_PER_PREMISE_SQL = """
WITH p AS (
  SELECT business_id, type, score, date,
         COALESCE(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END,
                  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS inspection_date
  FROM inspections)
SELECT business_id, inspection_date, type, score, date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY business_id ORDER BY inspection_date ASC NULLS LAST,
         type ASC NULLS FIRST, score ASC NULLS FIRST, date ASC NULLS FIRST) AS rn FROM p)
WHERE rn = 1
"""

_FIELDS = ["closing_date", "est_group_desc", "geolocation", "hours_of_operation", "id", "insp_freq",
           "opening_date", "premise_address1", "premise_address2", "premise_city", "premise_name",
           "premise_phone", "premise_state", "premise_zip", "risk", "rpt_area_desc", "seats", "status",
           "type_description"]

REGISTRY_FLATTEN_ALL_SQL = (
    "SELECT datasetid, "
    + ", ".join("g AS fields_geolocation" if f == "geolocation" else f"fields.{f} AS fields_{f}"
                for f in _FIELDS)
    + ", c AS geometry_coordinates, geometry.type AS geometry_type, record_timestamp, recordid "
    "FROM registry_nested, "
    "unnest(CASE WHEN len(fields.geolocation) > 0 THEN fields.geolocation ELSE [NULL::DOUBLE] END) AS t1(g), "
    "unnest(CASE WHEN len(geometry.coordinates) > 0 THEN geometry.coordinates ELSE [NULL::DOUBLE] END) AS t2(c)"
)

PREMISES_INSPECTION_OVERDUE_SQL = """
WITH i AS (
  SELECT business_id, CAST(COALESCE(
           CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d') END,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END) AS DATE) AS d
  FROM inspections),
l AS (SELECT business_id, MAX(d) AS last_inspection, CAST(MAX(d) + INTERVAL 6 MONTH AS DATE) AS next_due
      FROM i WHERE d <= DATE '2019-12-31' GROUP BY business_id)
SELECT HSISID, last_inspection, next_due, DATE '2019-12-31' - next_due AS days_overdue
FROM (SELECT DISTINCT HSISID FROM registry_flat) LEFT JOIN l ON business_id = HSISID
WHERE next_due IS NULL OR next_due < DATE '2019-12-31'
"""
