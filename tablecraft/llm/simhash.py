"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints become points: the number of ones in each pair of bits.  Two
fingerprints differ in at least as many bits as their points lie apart (sum of
differences, the Manhattan distance).  Points up to k apart agree on all axes of at
least 8 - k of eight groups, so they meet in a grid cell of so many groups.  There
the distance of the points is checked first, and then the bits themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm._stored import stored
from tablecraft.llm._words import slices
from tablecraft.operators.graph import connected_components
from tablecraft.tables import read_table

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16

#: Eight groups of four axes each, a byte of the fingerprint; more differing bits than this leave too little to join on.
MOST_BITS = 5
_GROUPS = 8
_ODD_BITS = 0x5555555555555555


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    A-Z count as lower case; a text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    begins = np.concatenate([[0], ends[:len(words) - size] + 1]).tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(ends), _SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], _HASH_SEED) for a, b in
                           zip(begins[k:k + _SHINGLES_AT_ONCE], ends[k:k + _SHINGLES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` (a null is an empty text) as a long, in a new or replaced column."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(texts.data[a:b].tobytes(), shingle) for texts in slices(batch.column("text"))
                      for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            kept = [i for i, c in enumerate(batch.schema.names) if c.lower() != name.lower()]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [column],
                                             [batch.schema.names[i] for i in kept] + [name])

    fields = [f for f in docs.schema.fields if f.name.lower() != name.lower()]
    return docs.mapInArrow(add, T.StructType([*fields, T.StructField(name, T.LongType())]))


def _grid_cells(value: Column, most: int) -> Column:
    """The point of a fingerprint, written as in :func:`_points`, seen from each choice of ``8 - most`` groups."""
    above = F.shiftrightunsigned(value, 1)
    any_set, both_set = (v.bitwiseAND(F.lit(_ODD_BITS)) for v in (value.bitwiseOR(above), value.bitwiseAND(above)))
    point = any_set.bitwiseOR(F.shiftleft(both_set, 1))
    masks = [sum(0xFF << 8 * g for g in groups) for groups in combinations(range(_GROUPS), _GROUPS - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in signed]), lambda mask: point.bitwiseAND(mask))


def _points(prints: np.ndarray) -> np.ndarray:
    """Ones in each pair of bits, as that many ones in the pair's place: points lie as far apart as these values differ in bits."""
    odd, above = np.uint64(_ODD_BITS), prints >> np.uint64(1)
    return (prints | above) & odd | (prints & above & odd) << np.uint64(1)


def _links(prints: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within a group, one fewer than members at most."""
    left = prints.view(np.uint64)  # of a signed value, numpy counts the bits of its magnitude
    points = _points(left)
    while len(left) > 1:
        root, reached = int(left[:1].view(np.int64)[0]), [(left[0], points[0])]
        left, points = left[1:], points[1:]
        while reached and len(left):
            value, point = reached.pop()
            near = np.flatnonzero(np.bitwise_count(points ^ point) <= most)
            near = near[np.bitwise_count(left[near] ^ value) <= most]
            if len(near):
                for other in left[near].view(np.int64).tolist():
                    yield root, other
                reached.extend(zip(left[near], points[near]))
                left, points = np.delete(left, near), np.delete(points, near)


def close_pairs(prints: DataFrame, most: int, cell_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all those differing in ``most`` bits or fewer.

    ``prints`` has one column of distinct longs.  Not every close pair is
    returned, but each one is connected by links between close pairs, so no
    component is split and a large group gives few rows.  A cell of over
    ``cell_rows`` fingerprints is cut into parts, and every two parts meet in a
    group of their own.
    """
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"fingerprints can be joined at 0 to {MOST_BITS} differing bits")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.toDF("print").repartition(tasks, F.xxhash64("print"))  # a small table that grows many times over
    points = spread.select("print", F.explode(_grid_cells(F.col("print"), most)).alias("cell"))
    sizes = points.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    met = (points.join(sizes.hint("merge"), "cell").withColumn("parts", F.ceil(F.col("n") / F.lit(cell_rows)))
           .select("cell", "print", part.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")))
    group = ["cell", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    groups = met.select(*group, "print").repartition("cell", "first", "second").sortWithinPartitions("cell", "first", "second", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            last = (rows[:, :3] != rows[-1, :3]).any(axis=1).nonzero()[0]
            whole = last[-1] + 1 if len(last) else 0
            rest = rows[whole:]
            yield linked(rows[:whole])
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cut = (rows[1:, :3] != rows[:-1, :3]).any(axis=1).nonzero()[0] + 1
        pairs = {pair for own in np.split(rows[:, 3], cut) for pair in _links(own, most)}
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.mapInArrow(link, "a long, b long").distinct()


def fingerprint_groups(prints: DataFrame, most: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` for all fingerprints of ``prints`` (``doc_id``, ``fingerprint``).

    ``component_id`` is the smallest ``doc_id`` among the documents that can be
    reached over links of ``most`` differing bits or fewer; null if none has an id.
    Copies count once, whatever their number.
    """
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    stars = connected_components(close_pairs(first.select("fingerprint"), most)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(stars.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest.hint("merge"), "component").select("fingerprint", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each row of ``docs``.

    Null and empty texts share fingerprint 0 and are linked like any others.  The
    narrow table of fingerprints is kept in the shared work folder, since both the
    grouping and the result read it.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    return prints.join(fingerprint_groups(prints, most).hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one row with its smallest ``doc_id`` stays.

    Rows are told apart by id and text, so repeated ids and rows without one are handled like any others.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    prints = stored(with_fingerprints(docs.select(key.alias("key"), "text"), shingle).select("key", "fingerprint"), "fingerprints")
    groups = fingerprint_groups(prints.select("key.doc_id", "fingerprint"), most)
    first = (prints.join(groups.hint("merge"), "fingerprint").where(F.col("key.doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component").agg(F.min("key").alias("key")).select("key"))
    return docs.select(key.alias("key"), F.struct("*").alias("row")).join(first.hint("merge"), "key").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group at four differing bits or fewer."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
