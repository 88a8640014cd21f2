"""Grouping observations that lie close to each other on the globe and in time."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column
from tablecraft.operators.graph import connected_components
from tablecraft.tables import kept

EARTH_RADIUS_KM = 6371.0

#: A cell's observations are compared in parts of about so many.
_PART = 2_000


def _sphere(latitude: Column, longitude: Column) -> dict[str, Column]:
    """The place as a point on the unit sphere, where neither the poles nor the 180th meridian are special."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def nearby_groups(rows: DataFrame, km: float, hours: float, latitude: str = "latitude", longitude: str = "longitude",
                  at: str = "at") -> DataFrame:
    """``rows`` with ``group``, equal for rows connected by links, directly or through others.

    Two rows are linked if their great-circle distance is at most ``km`` and their
    times ``at`` are at most ``hours`` apart.  A row without place or time is a group
    of its own.

    Space and time are cut into cells so small that all rows of one cell are linked.
    Cells are then linked to those around them, first by one row each.  Only
    neighbours that are still apart after that have all their rows compared, so
    dense places cost little; a crowded cell is compared in parts by several tasks.
    All tables here grow with ``rows``, so none is sent whole to every task.
    """
    span = 2 * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    edge, width = span / math.sqrt(3) * (1 - 1e-9), round(hours * 3_600_000_000)
    if not (km > 0 and width > 0):
        raise ValueError("km and hours are above 0")
    columns = {**_sphere(as_column(latitude), as_column(longitude)), "t": F.unix_micros(as_column(at).cast("timestamp"))}
    packed = kept(rows.select(F.struct(*[as_column(c) for c in rows.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])
                  .withColumn("id", F.monotonically_increasing_id()), "observations")
    axes = ["x", "y", "z"]
    cell = [F.floor(F.col(c) / edge).alias(f"c{c}") for c in axes] + [F.floor((F.col("t") - F.pmod("t", F.lit(width))) / width).alias("ct")]
    names = ["cx", "cy", "cz", "ct"]
    placed = packed.select("id", *axes, "t", *cell).dropna()
    cells = kept(placed.groupBy(*names).agg(F.min(F.struct("id", *axes, "t")).alias("one"), F.count(F.lit(1)).alias("n")), "cells")

    def linked(a: str, b: str) -> Column:
        apart = reduce(Column.__add__, [(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in axes])
        return (apart <= span ** 2) & (F.abs(F.col(f"{a}.t") - F.col(f"{b}.t")) <= width)

    # Half of the 5 x 5 x 5 x 3 cells around each one, so that every pair meets once; cells off the globe's surface are empty.
    step = F.explode(F.sequence(F.lit(188), F.lit(374)))
    around = cells.select(F.col("one").alias("a"), *names, step.alias("k")).select(
        "a", (F.col("cx") + F.expr("k div 75") - 2).alias("cx"), (F.col("cy") + F.expr("k div 15 % 5") - 2).alias("cy"),
        (F.col("cz") + F.expr("k div 3 % 5") - 2).alias("cz"), (F.col("ct") + F.expr("k % 3") - 1).alias("ct"))
    height = F.sqrt(reduce(Column.__add__, [((F.col(c) + 0.5) * edge) ** 2 for c in names[:3]]))
    pairs = kept(around.where(F.abs(height - 1) <= edge).join(cells.select(*names, F.col("one").alias("b"), "n").hint("merge"), names)
                 .select("a", "b", "n", linked("a", "b").alias("linked")), "cell-pairs")
    sure = connected_components(pairs.where("linked").select("a.id", "b.id"))

    def component(of: str) -> DataFrame:
        return sure.select(F.col("node").alias(f"{of}_id"), F.col("component").alias(f"{of}_component")).hint("merge")

    apart = (pairs.where("not linked").select(F.col("a.id").alias("a_id"), F.col("b.id").alias("b_id"), F.ceil(F.col("n") / _PART).alias("parts"))
             .join(component("a"), "a_id", "left").join(component("b"), "b_id", "left")
             .where(F.coalesce("a_component", "a_id") != F.coalesce("b_component", "b_id"))
             .select("a_id", "b_id", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    homes = placed.join(cells.select(*names, F.col("one.id").alias("cell"), "n").hint("merge"), names)
    point = F.struct(*axes, "t")
    left = homes.select(F.col("cell").alias("a_id"), point.alias("a")).distinct()
    right = homes.select(F.col("cell").alias("b_id"), point.alias("b"), F.pmod(F.xxhash64(*axes, "t"), F.ceil(F.col("n") / _PART)).alias("part")).distinct()
    more = apart.join(left.hint("merge"), "a_id").join(right.hint("merge"), ["b_id", "part"]).where(linked("a", "b")).select("a_id", "b_id").distinct()
    groups = connected_components(sure.toDF("a_id", "b_id").unionByName(more)).toDF("cell", "component")
    found = homes.select("id", "cell").join(groups.hint("merge"), "cell", "left").select("id", F.coalesce("component", "cell").alias("group"))
    others = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() != "group"]
    return packed.select("id", "row").join(found.hint("merge"), "id", "left").select(*others, F.coalesce("group", "id").alias("group"))
