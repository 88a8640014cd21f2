"""JSON text columns: parsing with a declared schema or a schema inferred from data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column


def _field_type(variant_schema: str, inexact: bool) -> str:
    """The narrowest of bigint, double and string that holds a field's values.

    ``inexact`` says that some integer among them would change as a double.
    """
    kind = variant_schema.upper()
    if kind in ("BIGINT", "VOID"):
        return "bigint"
    if inexact:
        return "string"
    if kind == "DOUBLE" or kind == "FLOAT" or kind.startswith("DECIMAL"):
        return "double"
    return "string"


def infer_object_fields(df: DataFrame, text_col: str) -> list[tuple[str, str]]:
    """Top-level keys of the JSON objects in ``text_col`` and the type each needs.

    The union of keys over every row is found with a distributed aggregate
    (one row per distinct key reaches the driver).  Each key is typed as the
    narrowest of bigint, double and string that holds every value seen.
    """
    parsed = df.select(F.try_parse_json(as_column(text_col)).alias("v")).where(F.col("v").isNotNull())
    per_key = df.sparkSession.sql(
        "SELECT e.key AS key, schema_of_variant_agg(e.value) AS kind, "
        "coalesce(bool_or(try_cast(try_variant_get(e.value, '$', 'double') AS DECIMAL(38, 0)) "
        "<> try_variant_get(e.value, '$', 'bigint') AND schema_of_variant(e.value) = 'BIGINT'), false) AS inexact "
        "FROM {src}, LATERAL variant_explode(v) AS e "
        "WHERE e.key IS NOT NULL GROUP BY e.key",
        src=parsed,
    )
    rows = sorted(per_key.collect(), key=lambda r: r["key"])
    return [(r["key"], _field_type(r["kind"], r["inexact"])) for r in rows]


def json_path(key: str) -> str:
    """A variant path selecting one top-level key, whatever characters it holds."""
    return "$[" + '"' + key.replace("\\", "\\\\").replace('"', '\\"') + '"' + "]"


def extract_fields(text, fields: list[tuple[str, str]]) -> list[Column]:
    """One column per (key, type): the key's value of a JSON object text, else null.

    Null, unparsable and non-object texts give nulls; a missing key gives null.
    """
    v = F.try_parse_json(as_column(text))
    return [F.try_variant_get(v, json_path(k), t).alias(k) for k, t in fields]


def parse_inferred(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one typed column per key found in the JSON objects of ``text_col``."""
    fields = infer_object_fields(df, text_col)
    return df.select(*[as_column(c) for c in keep], *extract_fields(text_col, fields))
