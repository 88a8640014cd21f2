"""Product events: JSON properties parsed with a schema inferred from every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.json import parse_inferred
from tablecraft.tables import read_table


def props_inferred(events: DataFrame) -> DataFrame:
    """``event_id`` plus one typed column per key of the ``props`` JSON objects."""
    return parse_inferred(events, "props", ["event_id"])


def event_props_inferred(spark: SparkSession, base: str) -> DataFrame:
    """Event ids with their JSON properties as typed columns."""
    return props_inferred(read_table(spark, base, "events"))


EVENT_PROPS_INFERRED_SQL = """
SELECT event_id, TRY_CAST(json_extract(props, '$.k') AS BIGINT) AS k FROM events
"""
