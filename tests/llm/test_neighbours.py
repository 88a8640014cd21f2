"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tablecraft.llm import neighbours


def by_hand(vectors: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    ids = [i for i in vectors if i != query]
    matrix, own = np.array([vectors[i] for i in ids], float), np.array(vectors[query], float)
    scores = matrix @ own / np.linalg.norm(matrix, axis=1) / np.linalg.norm(own)
    return sorted(zip(ids, scores.tolist()), key=lambda r: (-round(r[1], 12), r[0]))[:k]


def test_curve_visits_neighbouring_cells():
    for size, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=size)))
        place = neighbours.hilbert_position(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_copies_ties_and_odd_vectors(spark):
    same = [1.0, 2.0, 0.0]
    good = {i: same for i in range(40)} | {100: [2.0, 1.0, 0.0], 101: [0.0, 0.0, 3.0], 102: [-1.0, -2.0, 0.0], 50: [1.0, 1.0, 1.0]}
    odd = [(200, None), (201, [0.0] * 3), (202, [1.0, None, 1.0]), (203, [float("nan"), 1.0, 1.0]), (204, [float("inf"), 1.0, 1.0]),
           (205, [1.0]), (206, []), (None, same), (50, [1.0, 1.0, 1.0])]
    rows = spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<float>").repartition(4)
    got = neighbours.nearest(rows, F.col("vec_id") % 10 == 0).collect()
    queries = [i for i in good if i % 10 == 0]
    assert len(got) == 5 * len(queries)
    for q in queries:
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        wanted = by_hand(good, q, 5)
        assert [r.vec_id for r in own] == [i for i, _ in wanted] and np.allclose([r.score for r in own], [s for _, s in wanted])
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(rows.where("vec_id = 100"), F.lit(True)).count() == 0


def test_small_tables_are_compared_whole(spark):
    rng = np.random.default_rng(3)
    for _ in range(3):
        vectors = {i: rng.normal(size=8).tolist() for i in range(6)}
        rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
        got = neighbours.nearest(rows, F.lit(True)).collect()
        for q in vectors:
            assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [i for i, _ in by_hand(vectors, q, 5)]


def test_recall(spark, data_root):
    folder = f"{data_root}/sf0.1"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found: dict[int, set] = {}
    for r in neighbours.embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    queries = [i for i in vectors if i % 50 == 0]
    true = [len(found[q] & {i for i, _ in by_hand(vectors, q, 5)}) for q in queries]
    assert all(len(found[q]) == 5 for q in queries) and sum(true) >= 0.92 * 5 * len(queries)
