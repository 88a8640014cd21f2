"""File readers: delimited text, plain text, JSON, XML, Parquet, ORC and Avro.

Each reader takes the location from the caller and returns a lazy DataFrame.
Declaring a schema is preferred everywhere: it saves the inference pass over
the data and makes the result independent of which values happen to be seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructField, StructType

from tablecraft.functions.columns import as_column
from tablecraft.functions.text import latin1_to_cp1252

AVRO_SOURCE = "avro"
# Full class name of Spark's Avro source, for deployments where the short
# name is not registered.
AVRO_SOURCE_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None, *,
                   sep: str = ",", header: bool = True, quote: str = '"', escape: str = '"',
                   multiline: bool = False, infer: bool = False, encoding: str | None = None,
                   date_format: str | None = None, timestamp_format: str | None = None,
                   null_value: str = "") -> DataFrame:
    """Read delimited text files (a file, a folder or a glob) into a table.

    With a declared ``schema`` fields bind by position and unparsable values
    become null (permissive mode).  ``header`` skips the first line of every
    file.  ``multiline`` allows quoted fields that span lines; such files
    cannot be split, so parallelism then comes from the number of files.
    """
    reader = (
        spark.read.option("header", header).option("sep", sep).option("quote", quote)
        .option("escape", escape).option("multiLine", multiline).option("mode", "PERMISSIVE")
        .option("nullValue", null_value)
    )
    if encoding:
        reader = reader.option("encoding", encoding)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_cp1252_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    **options) -> DataFrame:
    """Read headed CSV written in Windows-1252, returning correct Unicode text.

    The bytes are decoded as ISO-8859-1, which every JVM supports and which
    agrees with Windows-1252 outside 0x80-0x9F; the characters of that block
    are then translated column by column, inside the JVM.
    """
    raw = read_delimited(spark, path, schema, encoding="ISO-8859-1", **options)
    return raw.select(
        *[latin1_to_cp1252(f.name).alias(f.name) if isinstance(f.dataType, StringType)
          else as_column(f.name) for f in raw.schema.fields]
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); lines end at LF, CR or CR LF."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, *,
              multiline: bool = False, timestamp_format: str | None = None,
              timestamp_ntz_format: str | None = None, time_zone: str | None = None) -> DataFrame:
    """Read JSON: one document per line, or with ``multiline`` one per file or array.

    ``time_zone`` names the zone of timestamps written without an offset;
    by default the session's zone applies.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    if time_zone:
        reader = reader.option("timeZone", time_zone)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if timestamp_ntz_format:
        reader = reader.option("timestampNTZFormat", timestamp_ntz_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None,
             keep_spaces: bool = True) -> DataFrame:
    """One row per ``row_tag`` element; child elements become columns.

    ``keep_spaces`` keeps leading and trailing spaces of text values, which
    Spark's XML reader would otherwise strip.
    """
    reader = (
        spark.read.format("xml").option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", not keep_spaces)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str, mode: str = "error") -> None:
    """Write one ``row_tag`` element per row; null columns are left out."""
    (df.write.mode(mode).format("xml").option("rowTag", row_tag).option("rootTag", root_tag)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").save(path))


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC files with Spark's native vectorised reader."""
    return spark.read.orc(path)


def _missing_source(err: Exception) -> bool:
    text = str(err)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro container files."""
    try:
        return spark.read.format(AVRO_SOURCE).load(path)
    except AnalysisException as err:
        if not _missing_source(err):
            raise
        return spark.read.format(AVRO_SOURCE_CLASS).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Avro container files."""
    try:
        df.write.mode(mode).format(AVRO_SOURCE).save(path)
    except AnalysisException as err:
        if not _missing_source(err):
            raise
        df.write.mode(mode).format(AVRO_SOURCE_CLASS).save(path)


def all_strings(names: list[str]) -> StructType:
    """A schema of string columns, for reading a headed file without inference."""
    return StructType([StructField(n, StringType()) for n in names])
