"""Mixing document sources to weights that change over the course of training.

Each source has a weight at the start and at the end of training and moves
evenly from one to the other.  The integral of that line fixes how many words
the source supplies in all; its inverse says at which moment of training each of
its documents is due.  Sorting by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column
from tablecraft.llm._words import WORD_GAP
from tablecraft.tables import read_table

#: Weights (at the start, at the end) dealt to the sources in name order, over and over.
#: Heavy sources lead early and the light ones catch up; the means are 5, 2 and 1.
CURRICULUM = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; none in a null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")).cast("long")


def dealt_schedules(docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM) -> DataFrame:
    """A schedule for each source of ``docs``: name order, null last, takes the curriculum's pairs in turn.

    The numbering sees one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in curriculum])
    pair = F.get(pairs, F.pmod(turn, F.lit(len(curriculum))))
    names = docs.groupBy("source").agg(F.lit(1).alias("_"))
    return names.select("source", pair["a"].alias("start_weight"), pair["b"].alias("end_weight"))


def _tag(source: Column) -> Column:
    """The source as a key that is never null and sorts like it, null last."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit("t"))


def source_targets(sizes: DataFrame, schedules: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Words each source supplies: ``budget`` times all words, dealt by mean weight.

    ``sizes`` has one row per source (``tag``, ``source_size``).  No target is
    above ``max_repeats`` times its source; what such a source leaves goes to the
    others by weight.  Taking sources by the level at which they are used up
    finds that state at once: those whose limit lies under the common level get
    their limit, the others the level times their weight.
    """
    plans = schedules.select(_tag(F.col("source")).alias("tag"), F.col("start_weight").cast("double").alias("a"),
                             F.col("end_weight").cast("double").alias("b"))
    limits = (
        sizes.join(plans, "tag", "left").na.fill(0.0, ["a", "b"])
        .withColumn("weight", (F.col("a") + F.col("b")) / 2)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", F.when(F.col("weight") > 0, F.try_divide("limit", "weight")))
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("level").asc_nulls_last(), "tag")
    budget_words = F.sum("source_size").over(everything) * F.lit(float(budget))
    used_up = (F.col("level") * F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
               + F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    judged = limits.withColumn("full", F.coalesce(used_up <= budget_words, F.lit(False))).withColumn("words", budget_words)
    rest = F.col("words") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    level = F.try_divide(rest, F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.coalesce(level * F.col("weight"), F.lit(0.0)))
    return judged.select("tag", "a", "b", F.least(target, F.col("limit")).alias("target"))


def _moment(part: Column) -> Column:
    """When a source has supplied ``part`` of its target, its weight going evenly from a to b."""
    a, b = F.col("a"), F.col("b")
    return F.coalesce(F.try_divide(part * (a + b), a + F.sqrt(a * a + (b * b - a * a) * part)), F.lit(0.0))


def mix_sources(docs: DataFrame, schedules: DataFrame, size: str, row_key: Sequence[str] = ("doc_id",),
                budget: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Which documents the mix takes, how many of their words, and when.

    ``docs`` has a ``source`` and a column ``size`` of words; ``schedules`` has
    ``source``, ``start_weight`` and ``end_weight``.  A source's documents line up
    in an order drawn from ``row_key``, end to end and over again, and the mix
    takes words from that line until the source's target is met, so the last
    document taken may be cut.  Added columns (replacing any of the same name):

    * ``source_size`` and ``target``: words of the source, and those wanted from it;
    * ``taken``: words taken of this document, repeats counted;
    * ``positions``: moments from 0 to 1 at which it is due, one per repeat.

    A null or negative size counts as 0.  Documents without words, and those of
    sources without a schedule, are kept with nothing taken.  Rows alike in
    ``row_key`` and size share their places in any order.

    A source may hold most rows: its line is cut into 65,536 stretches by hash,
    and only the sums of stretches are gathered by source.
    """
    rows = docs.select(
        F.struct(*[as_column(c) for c in docs.columns]).alias("row"), _tag(F.col("source")).alias("tag"),
        F.greatest(F.coalesce(as_column(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.xxhash64(*[as_column(c) for c in row_key], as_column(size)).alias("dice"),
    ).withColumn("stretch", F.shiftright("dice", 48))
    sums = rows.groupBy("tag", "stretch").agg(F.sum("size").alias("words"))
    line = Window.partitionBy("tag").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sums.groupBy("tag").agg(F.sum("words").alias("source_size"))
    targets = sizes.join(source_targets(sizes, schedules, budget, max_repeats), "tag")
    starts = sums.select("tag", "stretch", F.coalesce(F.sum("words").over(line), F.lit(0)).alias("before"))
    here = Window.partitionBy("tag", "stretch").orderBy("dice", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.join(starts.join(targets, "tag"), ["tag", "stretch"])
        .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(here), F.lit(0)))
        .withColumn("wanted", F.round("target").cast("long"))
    )
    begins = [F.col("start") + F.col("source_size") * F.lit(k) for k in range(max_repeats)]
    words = [F.greatest(F.least(F.col("wanted") - at, F.col("size")), F.lit(0)) for at in begins]
    moments = [F.when(n > 0, _moment(F.try_divide(at, F.col("wanted")))) for at, n in zip(begins, words)]
    added = {"source_size": F.col("source_size"), "target": F.col("target"),
             "taken": sum(words[1:], words[0]), "positions": F.array_compact(F.array(*moments))}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.select(*kept, *[v.alias(k) for k, v in added.items()])


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is due, range-sorted by ``position``, with its number of the repeat."""
    due = mixed.select("*", F.posexplode("positions").alias("repeat", "position")).drop("positions")
    return due.orderBy("position")


def documents_mixed_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, first due first, with the words taken of each; those never due come last."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, dealt_schedules(docs), "size")
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
