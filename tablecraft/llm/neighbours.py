"""Approximate nearest neighbours by cosine, along several shifted Hilbert curves.

Each curve orders all vectors by a random projection of its own, shifted by a random
amount.  Near vectors lie near each other on most curves, so a query is compared with
the blocks around its place on each curve, and the best of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.tables import ensure_checkpointing, read_table

_PROJECTED, _CURVE_BITS = 3, 16
_BLOCK_ROWS, _LEAST_BLOCKS, _QUERIES_AT_ONCE = 50_000, 12, 20_000


def hilbert_position(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with integer coordinates of ``bits`` bits (rows are points).

    Going from the highest bit down, each cell's orientation is undone in the lower
    bits; what is left reads as a Gray code.
    """
    axes = [c.astype(np.int64) for c in points.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            axes[k] = axes[k] ^ swap if k else axes[0]
    place, odd = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            odd ^= axis >> bit & 1
            place = place << 1 | odd
    return place


def _places(unit: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Place of each unit vector on every curve (curves x vectors)."""
    rng, out = np.random.default_rng(seed), []
    for _ in range(curves):
        axes = np.linalg.qr(rng.normal(size=(max(unit.shape[1], _PROJECTED), _PROJECTED)))[0][:unit.shape[1]]
        spread = 1 / (1 + np.exp(-1.7 * np.sqrt(unit.shape[1]) * (unit @ axes)))
        shifted = (spread + rng.uniform(0, 1, _PROJECTED)) / 2
        out.append(hilbert_position((shifted * ((1 << _CURVE_BITS) - 1)).astype(np.int64), _CURVE_BITS))
    return np.array(out)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id and a finite vector other than zero, of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (usual["length"] if usual else 0))


def nearest(vectors: DataFrame, is_query, k: int = 5, curves: int = 8, reach: float = 0.1, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` that meets the condition ``is_query``.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine,
    in double precision); equal scores go by ``vec_id``.  Rows with the query's own
    id are no candidates.  Vectors that are null, zero, not finite or of another
    length than most take no part.

    ``reach`` is the share of all vectors that a query sees on each side of its
    place on a curve.  Vectors without any structure need about 0.1 for nine true
    neighbours in ten; clustered ones far less.  Of equal vectors only the
    ``k`` + 1 with the smallest ids can be answers, so no more are kept, and equal
    queries are searched once.
    """
    spark = vectors.sparkSession
    ensure_checkpointing(spark)
    rows = _usable(vectors)
    queries = rows.where(is_query).distinct()
    searched = queries.groupBy("embedding").agg(F.min("vec_id").alias("search"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding").distinct()
    both = candidates.withColumn("search", F.lit(None).cast("long")).unionByName(searched.withColumn("vec_id", F.lit(None).cast("long")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column("embedding"))
            places = _places(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), curves, seed)
            for curve, place in enumerate(places):
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("vec_id", "search", "embedding")],
                                                  pa.array(np.full(len(place), curve)), pa.array(place)],
                                                 ["vec_id", "search", "embedding", "curve", "place"])

    held = candidates.count()
    small = held < _LEAST_BLOCKS * 2 * (k + 1)  # blocks would hold too few vectors, so all are compared
    curves = 1 if small else curves
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = both.mapInArrow(place, f"vec_id long, search long, embedding {kind}, curve long, place long")
    blocks = 1 if small else curves * max(_LEAST_BLOCKS, -(-held // _BLOCK_ROWS))
    ordered = placed.repartitionByRange(blocks, "curve", "place").select(
        "vec_id", "search", "embedding", F.spark_partition_id().alias("block")).checkpoint()
    dealt = ordered.agg(F.max("block"), F.count("search")).first()
    side = int(np.ceil(reach * ((dealt[0] or 0) + 1) / curves))
    parts = max(1, int(np.ceil(dealt[1] / curves * (2 * reach + 1 / _LEAST_BLOCKS) / _QUERIES_AT_ONCE)))
    near = (ordered.where("search is not null").select("search", F.col("embedding").alias("wanted"), F.pmod(F.xxhash64("search"), F.lit(parts)).alias("part"),
                                                       F.explode(F.sequence(F.col("block") - side, F.col("block") + side)).alias("block")))
    there = ordered.where("vec_id is not null").select("vec_id", "embedding", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def compare(own: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if own.num_rows and block.num_rows:
            wanted, held = _matrix(own["wanted"]), _matrix(block["embedding"])
            wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
            ids, searches = block["vec_id"].to_numpy(), own["search"].to_numpy()
            held /= np.linalg.norm(held, axis=1, keepdims=True)
            n = min(k + 1, len(held))
            for a in range(0, len(wanted), 256):
                scores = wanted[a:a + 256] @ held.T
                least = np.partition(scores, len(held) - n, axis=1)[:, len(held) - n]
                row, at = np.nonzero(scores >= least[:, None] - 1e-9)
                exact = (wanted[a + row] * held[at]).sum(axis=1)  # the product of matrices rounds by place, which would break ties
                order = np.lexsort((ids[at], -exact, row))
                row, at, exact = row[order], at[order], exact[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < n
                found.append((searches[a + row[first]], ids[at[first]], exact[first]))
        search, vec_id, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"search": search, "vec_id": vec_id, "score": score})

    merged = (near.groupBy("block", "part").cogroup(there.groupBy("block", "part")).applyInArrow(compare, "search long, vec_id long, score double")
              .groupBy("search", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    answers = merged.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    named = queries.join(searched, "embedding").select(F.col("vec_id").alias("query_id"), "search")
    others = named.join(answers, "search").where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all embeddings."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
