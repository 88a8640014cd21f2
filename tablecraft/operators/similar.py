"""Pairs of sets that share most of their members."""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sets meet by so many common members at once, if a similar pair must have as many and neither has over ``_MOST``.
_TOGETHER = 4
_MOST = 20


def compared_sets(sets: DataFrame, share: tuple[int, int] = (3, 5)) -> DataFrame:
    """Pairs ``a``, ``b`` of ids and members that :func:`similar_sets` compares; a pair may come several times.

    Members are put in order, the rarest first.  Sets that are similar enough have
    their rarest common members among the first few of each.  Only sets that share
    four of these are compared, so members that many sets hold join none of them by
    themselves.  Pairs of very small or large sets need to share only one of these.
    """
    part, whole = share

    def common(size: Column | int) -> Column | int:
        """The fewest members that a set of ``size`` shares with a similar one that is not larger."""
        return -(-size * part // whole) if isinstance(size, int) else F.ceil(size * part / F.lit(whole)).cast("int")

    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small tables here grow many times over
    single = sets.select("id", F.explode("members").alias("member"))
    rarity = single.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    ordered = single.join(rarity, "member").repartition(tasks, "id").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "member"))).alias("members"))
    ordered = ordered.select("id", F.transform("members", lambda m: m["member"]).alias("members"))

    # Each choice of places is a number with their bits set; in order, the choices from the first n places come first.
    size = F.size("members")
    widest = max(n - max(common(n), _TOGETHER) + _TOGETHER for n in range(_TOGETHER, _MOST + 1))
    choices = F.expr(f"array({', '.join(map(str, sorted(sum(1 << i for i in c) for c in combinations(range(widest), _TOGETHER))))})")
    within = F.get(F.array(*[F.lit(comb(n, _TOGETHER)) for n in range(widest + 1)]), size - F.greatest(common(size), F.lit(_TOGETHER)) + _TOGETHER)
    several = F.slice(choices, F.lit(1), F.when(size.between(_TOGETHER, _MOST), within).otherwise(0))
    alone = F.when((common(size) < _TOGETHER) | (size * whole > _MOST * part), size - common(size) + 1).otherwise(0)
    keys = F.concat(
        F.transform(several, lambda c: F.struct(F.lit(True).alias("several"), F.xxhash64(F.filter("members", lambda m, i: F.getbit(c, i) == 1)).alias("hash"))),
        F.transform(F.slice("members", F.lit(1), alone), lambda m: F.struct(F.lit(False).alias("several"), F.xxhash64(m).alias("hash"))))
    met = ordered.select("id", "members", F.explode(keys).alias("key")).select("id", "members", "key.*").repartition(tasks, "hash", "several")

    a, b = met.alias("a"), met.alias("b")
    smaller, larger = (of(F.size("a.members"), F.size("b.members")) for of in (F.least, F.greatest))
    needed = F.col("a.several") | (common(larger) < _TOGETHER) | (larger > _MOST)
    return a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.several") == F.col("b.several"))
                   & (F.col("a.id") < F.col("b.id")) & (smaller * whole >= larger * part) & needed).select(
        *[F.struct(f"{side}.id", f"{side}.members").alias(side) for side in "ab"])


def similar_sets(sets: DataFrame, share: tuple[int, int] = (3, 5)) -> DataFrame:
    """Pairs ``a``, ``b`` of ids (``a`` the smaller) whose sets share at least ``share`` of all members found in either.

    ``sets`` has a unique ``id`` and ``members``, an array without repeats; empty sets
    match nothing.  ``share`` is a fraction as numerator and denominator, compared
    exactly.
    """
    part, whole = share
    shared = F.size(F.array_intersect("a.members", "b.members"))
    either = F.size("a.members") + F.size("b.members") - shared
    return compared_sets(sets, share).where(shared * whole >= either * part).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
