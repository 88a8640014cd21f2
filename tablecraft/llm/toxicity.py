"""A toxicity score that does not depend on which group of people a text mentions.

A logistic regression over words and word beginnings.  Besides the labelled texts it
sees a copy of each text that mentions a group, with the group's name exchanged for
another one, and pays for every difference between the two scores.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm._words import SequenceHash, Texts, mix, signed, slices, word_hashes
from tablecraft.tables import read_table

#: Names of groups; each is exchanged for the next one of its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("immigrants", "citizens", "refugees"), ("disabled", "deaf", "blind"),
)

_GAPS = np.array([b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 for b in range(256)])
_BEGINNINGS = (3, 4, 5, 6, 7)
_FILTER_BITS = 20
_LENGTH, _BIAS = 0, 1


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the capitals of Latin-1 in UTF-8."""
    low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    low[accented] += np.uint8(32)
    return low


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning (in bytes), and the words of each text."""
    starts, ends, firsts = texts.words(_GAPS)
    data = _lower(texts.data)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    rows, found = [text], [word_hashes(data, starts, ends)]
    sequence = SequenceHash(data.astype(np.uint64) + np.uint64(1))
    for n in _BEGINNINGS:
        long = np.flatnonzero(ends - starts >= n)
        rows.append(text[long])
        found.append(mix(sequence(starts[long], starts[long] + n) + np.uint64(n)))
    return np.concatenate(rows), np.concatenate(found), np.diff(firsts)


def exchanged(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with each group's name exchanged for the next one of its line."""
    following = {a: b for line in terms for a, b in zip(line, [*line[1:], line[0]])}
    return re.sub(r"\b(" + "|".join(map(re.escape, following)) + r")\b", lambda m: following[m[0].lower()], text, flags=re.I)


@dataclass
class ToxicityModel:
    """Weights of a bounded number of features; the first two are the text's length and a constant."""

    features: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.features >> np.uint64(64 - _FILTER_BITS)] = True

    def values(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values (log of 1 + count) of the feature matrix."""
        row, found, n_words = _features(texts)
        maybe = self.seen[found >> np.uint64(64 - _FILTER_BITS)]
        row, found = row[maybe], found[maybe]
        column = np.minimum(np.searchsorted(self.features, found), max(len(self.features) - 1, 0))
        known = self.features[column] == found if len(self.features) else np.zeros(0, bool)
        width = len(self.features) + 2
        cells, n = np.unique(row[known] * width + column[known] + 2, return_counts=True)
        texts_ = np.arange(len(n_words))
        return (np.concatenate([cells // width, texts_, texts_]),
                np.concatenate([cells % width, np.full(len(texts_), _LENGTH), np.full(len(texts_), _BIAS)]),
                np.concatenate([np.log1p(n), np.log1p(n_words) / 10, np.ones(len(texts_))]))

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a null counts as an empty text."""
        out = [np.zeros(0)]
        for texts in slices(column):
            row, at, value = self.values(texts)
            margin = np.bincount(row, value * self.weights[at], minlength=texts.last - texts.first)
            out.append(1 / (1 + np.exp(-np.clip(margin, -500, 500))))
        return np.concatenate(out)


def _fit(rows: tuple, labels: np.ndarray, swaps: tuple, width: int, ridge: float, fairness: float) -> np.ndarray:
    """Weights by Newton steps: log loss, a ridge, and the squared score change of each exchanged text."""
    (row, col, value), (s_row, s_col, s_value) = rows, swaps
    n_swaps = int(s_row.max(initial=-1)) + 1
    weights, free = np.zeros(width), np.full(width, ridge)
    free[_BIAS] = free[_LENGTH] = 1e-3

    def margins(w):
        return np.bincount(row, value * w[col], minlength=len(labels))

    def back(r):
        return np.bincount(col, value * r[row], minlength=width)

    def unfair(w):
        change = np.bincount(s_row, s_value * w[s_col], minlength=n_swaps)
        return fairness * np.bincount(s_col, s_value * change[s_row], minlength=width)

    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(margins(weights), -500, 500)))
        slope = back(p - labels) + free * weights + unfair(weights)
        curve = np.maximum(p * (1 - p), 1e-6)
        step, left = np.zeros(width), -slope
        direction, size = left.copy(), left @ left
        for _ in range(40):  # conjugate gradients
            if size < 1e-10:
                break
            bent = back(curve * margins(direction)) + free * direction + unfair(direction)
            far = size / (direction @ bent)
            step, left = step + far * direction, left - far * bent
            size, last = left @ left, size
            direction = left + size / last * direction
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train(texts: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, features: int = 4000,
          ridge: float = 0.3, fairness: float = 10.0) -> ToxicityModel:
    """Fit a model to ``texts`` (``text``, ``toxic`` 0 or 1), a sample whose size the caller bounds.

    The ``features`` words and beginnings that tell the labels apart best (chi
    square over how many texts hold them) are kept; only their counts come to the
    driver.  Without labelled rows the score is 0.5 for every text.
    """
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                row, found, _ = _features(part)
                order = np.lexsort((row, found))
                row, found = row[order], found[order]
                once = np.ones(len(row), bool)
                once[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                row, found = row[once], found[once]
                kinds, at = np.unique(found, return_inverse=True)
                hits = np.bincount(at, toxic[part.first + row], minlength=len(kinds)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed(kinds)), pa.array(np.bincount(at, minlength=len(kinds))), pa.array(hits)],
                                                 ["feature", "n", "toxic"])

    totals = texts.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    share = (totals["toxic"] or 0) / max(totals["n"], 1)
    counts = texts.mapInArrow(count, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = F.pow(F.col("toxic") - F.col("n") * share, 2) / (F.col("n") * (totals["n"] - F.col("n") + 1.0))
    best = counts.where("n > 2").orderBy(surprise.desc(), "feature").limit(features).select("feature").collect()
    model = ToxicityModel(np.sort(np.array([r["feature"] for r in best], np.int64).view(np.uint64)), np.zeros(len(best) + 2))
    if not totals["n"]:
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for part in slices(batch.column("text")):
                own = [part.data[a:b].tobytes().decode() for a, b in zip(part.offsets[:-1], part.offsets[1:])]
                swapped = [exchanged(t, terms) for t in own]
                changed = [k for k, (a, b) in enumerate(zip(own, swapped)) if a != b]
                other = {k: cells for k, cells in zip(changed, rows(pa.array([swapped[k] for k in changed], pa.string())))}
                for k, cells in enumerate(rows(pa.array(own, pa.string()))):
                    yield pa.RecordBatch.from_pylist([{"toxic": toxic[part.first + k], "own": cells, "swapped": other.get(k)}], schema)

    def rows(column: pa.Array) -> Iterator[list[dict]]:
        for part in slices(column):
            row, at, value = model.values(part)
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(part.last - part.first + 1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield [{"at": int(c), "value": float(v)} for c, v in zip(at[order[a:b]], value[order[a:b]])]

    cells = pa.list_(pa.struct([("at", pa.int32()), ("value", pa.float64())]))
    schema = pa.schema([("toxic", pa.int32()), ("own", cells), ("swapped", cells)])
    seen = texts.mapInArrow(measure, "toxic int, own array<struct<at:int,value:double>>, swapped array<struct<at:int,value:double>>").toArrow()

    def matrix(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column = column.combine_chunks()
        n = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = column.flatten()
        return np.repeat(np.arange(len(n)), n), flat.field(0).to_numpy(), flat.field(1).to_numpy()

    own, swapped = matrix(seen["own"]), matrix(seen["swapped"])
    both = np.isin(own[0], swapped[0])
    swaps = tuple(np.concatenate([a, b[both]]) for a, b in zip(swapped[:2], own[:2])) + (np.concatenate([swapped[2], -own[2][both]]),)
    labels = seen["toxic"].to_numpy().astype(float)
    return ToxicityModel(model.features, _fit(own, labels, swaps, len(model.weights), ridge, fairness))


def _by_batch(docs: DataFrame, model: ToxicityModel, change: Callable, schema: T.StructType) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield change(batch, sent.value.scores(batch.column("text")))

    return docs.mapInArrow(run, schema)


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the score of ``text`` (0 to 1, a null as an empty text) in a new or replaced column."""
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()])
    return _by_batch(docs, model, lambda batch, scores: batch.append_column(name, pa.array(scores)),
                     T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``."""
    return _by_batch(docs, model, lambda batch, scores: batch.filter(pa.array(scores < threshold)), docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 20_000, folds: int = 5) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents outside the held-out fold.

    The documents are drawn by a hash of their id.  A document labelled more than
    once counts as toxic if one label says so; a null label or id is no label.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.where(~held_out(F.col("doc_id"), folds)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def held_out(doc_id, folds: int):
    """Whether a document is in the fold that no model learns from; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model that learned from the labels of four folds in five."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(labelled_sample(docs, read_table(spark, folder, "labels")))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
