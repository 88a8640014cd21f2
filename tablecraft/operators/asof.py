"""Joining rows by time: the last state before a moment, and stretches that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column

#: Rows of one key and slot are compared in parts of about so many.
_PART = 2_000


def last_before(requests: DataFrame, history: DataFrame, keys: Sequence[str], moment: str, at: str,
                name: str = "found", slot_days: int = 32) -> DataFrame:
    """``requests`` with the last row of ``history`` of the same ``keys`` at or before ``moment``, as struct ``name``.

    ``at`` is the time of a history row; it and ``moment`` are both dates or both
    timestamps.  The struct is null where no row is that early.  Of rows of one time
    the greatest counts.  A null key matches a null key, a null moment nothing.

    Both tables are put in one order of time, so nothing is compared pair by pair.
    That is done within slots of ``slot_days``; only the last row of each slot is
    carried on to the next ones, so a key with a large share of all rows is spread out.
    """
    keys = list(keys)
    asked = requests.select(*[as_column(k) for k in keys], F.col(moment).alias("_at"), F.lit(1).alias("_kind"),
                            F.struct(*[as_column(c) for c in requests.columns]).alias("_request"))
    known = history.where(F.col(at).isNotNull()).select(*[as_column(k) for k in keys], F.col(at).alias("_at"), F.lit(0).alias("_kind"),
                                                        F.struct(*[as_column(c) for c in history.columns]).alias("_row"))
    both = (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("_slot", F.floor(F.unix_date(F.col("_at").cast("date")) / slot_days)))
    in_slot = Window.partitionBy(*keys, "_slot").orderBy("_at", "_kind", "_row").rowsBetween(Window.unboundedPreceding, 0)
    earlier_slots = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*keys, "_slot").agg(F.max(F.when(F.col("_kind") == 0, F.struct("_at", "_row"))).alias("_end"))
    carried = ends.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_slot").alias("_in"), F.last("_end", True).over(earlier_slots)["_row"].alias("_before"))
    same = F.col("_slot").eqNullSafe(F.col("_in"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    found = both.withColumn("_own", F.last("_row", True).over(in_slot)).where("_kind = 1").join(carried, same)
    last = F.when(F.col("_at").isNotNull(), F.coalesce("_own", "_before"))
    return found.select(*[F.col("_request")[c].alias(c) for c in requests.columns], last.alias(name))


def overlaps(items: DataFrame, keys: Sequence[str], start: str, end: str, first: Column, slot: int = 3600) -> DataFrame:
    """Pairs ``a``, ``b`` (structs) of ``items`` with equal ``keys`` that overlap in time, as ``first`` orders them.

    ``start`` and ``end`` are whole numbers, such as seconds; an item covers
    ``start`` but not ``end``.  ``first`` is a condition on ``a`` and ``b`` that one
    order of a pair fulfils.  Null keys match nothing.

    Items meet in the slots of length ``slot`` that they cover, and a pair counts in
    the slot where its overlap begins, so once.  Where very many items share a slot,
    one side is dealt to several tasks.
    """
    last = F.col(end) - 1
    spread = items.where(F.col(end) > F.col(start)).select(
        *[as_column(k).alias(f"_{i}") for i, k in enumerate(keys)], F.struct(*[as_column(c) for c in items.columns]).alias("item"),
        F.explode(F.sequence(F.floor(F.col(start) / slot), F.floor(last / slot))).alias("_slot"))
    names = [*[f"_{i}" for i in range(len(keys))], "_slot"]
    parts = spread.groupBy(*names).agg(F.ceil(F.count(F.lit(1)) / _PART).alias("_parts")).where("_parts > 1")
    sized = spread.join(parts, names, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1).cast("long")))
    left = sized.select(*names, F.col("item").alias("a"), F.pmod(F.xxhash64("item"), F.col("_parts")).alias("_part"))
    right = sized.select(*names, F.col("item").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    begin = F.greatest(f"a.{start}", f"b.{start}")
    together = (begin < F.least(f"a.{end}", f"b.{end}")) & (F.floor(begin / slot) == F.col("_slot"))
    return left.join(right, [*names, "_part"]).where(first & together).select("a", "b")
