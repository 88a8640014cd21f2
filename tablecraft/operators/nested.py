"""Flattening nested documents and nesting child rows into documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablecraft.functions.columns import as_column


def _check_unique(names: list[str]) -> None:
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"flattening gives the column name {n!r} twice")
        seen.add(n)


def flatten_all(df: DataFrame, sep: str = "_", outer: bool = True) -> DataFrame:
    """Flatten structs and explode arrays at any depth, keeping column order.

    A struct field becomes a column named by its path joined with ``sep``;
    each array becomes one row per element (with ``outer`` an empty or null
    array, or a null struct, still gives one row holding null).  Sibling
    arrays multiply rows.  Two paths giving the same name raise ``ValueError``.
    Each step is one ``select``; only one generator is allowed per select, so
    arrays are exploded one at a time.
    """
    explode = F.explode_outer if outer else F.explode
    while True:
        fields = df.schema.fields
        if any(isinstance(f.dataType, StructType) for f in fields):
            cols: list[Column] = []
            names: list[str] = []
            for f in fields:
                if isinstance(f.dataType, StructType):
                    for sub in f.dataType.fields:
                        new = f"{f.name}{sep}{sub.name}"
                        cols.append(as_column(f.name)[sub.name].alias(new))
                        names.append(new)
                else:
                    cols.append(as_column(f.name))
                    names.append(f.name)
            _check_unique(names)
            df = df.select(*cols)
            continue
        arrays = [f for f in fields if isinstance(f.dataType, ArrayType)]
        if not arrays:
            return df
        target = arrays[0].name
        df = df.select(
            *[explode(as_column(f.name)).alias(f.name) if f.name == target else as_column(f.name)
              for f in fields]
        )


def flatten_lines(df: DataFrame, lines: str, headers: Sequence[str] = ()) -> DataFrame:
    """One row per element of the ``lines`` array of structs.

    Fields of each ``headers`` struct and the other scalar columns repeat on
    every line, followed by the line's own fields.  Documents with an empty or
    null array give no row.
    """
    headers = list(headers)
    scalars = [c for c in df.columns if c != lines and c not in headers]
    exploded = df.select(
        *[as_column(h) for h in headers], *[as_column(s) for s in scalars],
        F.explode(as_column(lines)).alias("_line"),
    )
    return exploded.select(
        *[F.col(f"`{h}`.*") for h in headers], *[as_column(s) for s in scalars], F.col("_line.*")
    )


def collect_sorted(fields: Sequence[str], sort_by: Sequence[str]) -> Column:
    """Aggregate: an array of ``struct(fields)`` sorted by ``sort_by`` (nulls first).

    Sorting is explicit because collected order is otherwise arbitrary.
    """
    sort_by = list(sort_by)
    rest = [f for f in fields if f not in sort_by]
    keyed = F.sort_array(F.collect_list(F.struct(*[as_column(c) for c in sort_by + rest])))
    return F.transform(keyed, lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def nest_children(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                  fields: Sequence[str], sort_by: Sequence[str], name: str,
                  how: str = "inner") -> DataFrame:
    """Attach to each parent row an array of its child records.

    Children are aggregated per key first (partial aggregation happens on
    the map side) and joined once; a parent then never multiplies.  With
    ``how='inner'`` childless parents are dropped; with ``how='left'`` they
    get an empty array.  Children without a parent are ignored.
    """
    docs = child.groupBy(as_column(child_key).alias("_key")).agg(
        collect_sorted(fields, sort_by).alias(name)
    )
    joined = parent.join(docs, as_column(parent_key) == F.col("_key"), how)
    out = [as_column(c) for c in parent.columns]
    if how == "inner":
        out.append(F.col(name))
    else:
        out.append(F.coalesce(F.col(name), F.array().cast(docs.schema[name].dataType)).alias(name))
    return joined.select(*out)


def count_children(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                   name: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of every parent and the number of its children (0 when none)."""
    counts = child.groupBy(as_column(child_key).alias("_key")).agg(F.count(F.lit(1)).alias(name))
    joined = parent.join(counts, as_column(parent_key) == F.col("_key"), "left")
    return joined.select(*[as_column(c) for c in keep], F.coalesce(F.col(name), F.lit(0)).alias(name))


def unpack_json_array(df: DataFrame, text_col: str, element_schema: StructType,
                      keep: Sequence[str], **options: str) -> DataFrame:
    """Expand a JSON array-of-records text column into child rows inside each parent row.

    Parsing and exploding happen within the row, so each child stays with
    its own parent.  A parent whose array is empty, null or unparsable gives
    one row with null child fields.
    """
    parsed = F.from_json(as_column(text_col), ArrayType(element_schema), {"mode": "PERMISSIVE", **options})
    exploded = df.select(*[as_column(c) for c in keep], F.explode_outer(parsed).alias("_child"))
    return exploded.select(
        *[as_column(c) for c in keep], *[F.col("_child")[f.name].alias(f.name) for f in element_schema.fields]
    )
