"""Removing passages that stand more than once in a collection of documents.

Documents are parsed against the collection itself, as relative Lempel-Ziv parsing
does against a reference.  The reference is cut into blocks by content: all
neighbouring windows of words that share their lowest-hashed short word sequence,
the anchor, form one block, so a repeated passage falls into the same blocks
wherever it stands.  A document's factor is long if the whole block stands
elsewhere; that takes one lookup.  Where blocks share only their anchor, a copy
begins or ends: at these factor boundaries every window is looked up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.functions.columns import as_column
from tablecraft.llm._words import WORD_GAP, SequenceHash, Texts, signed, slices, word_hashes
from tablecraft.tables import ensure_checkpointing, read_table

_ANCHOR_WORDS = 6
_KEY = ["row_key", "text_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    """What tells rows apart: the id and a hash of the text.

    Ids that are whole numbers stay as they are, since they take less room in a
    shuffle than a hash.  Rows alike in both have the same repeats.
    """
    whole = docs.schema["doc_id"].dataType.typeName() in ("long", "integer", "short", "byte")
    row_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")) if whole else F.xxhash64("doc_id")
    return docs.withColumns({"row_key": row_key, "text_key": F.xxhash64("text")})


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if 0 < rest < len(values) else values[:0] if rest else values


def _blocks(texts: Texts, window: int):
    """Text, anchor, hash, first window and number of windows of each block, and whether its anchor repeats in it."""
    starts, ends, firsts = texts.words()
    sequence = SequenceHash(word_hashes(texts.data, starts, ends))
    at = np.arange(max(0, len(starts) - _ANCHOR_WORDS + 1))
    short = sequence(at, at + _ANCHOR_WORDS)
    reach = window - _ANCHOR_WORDS + 1
    anchors = _lowest(short, reach)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    inside = text[:len(anchors)] == text[window - 1:window - 1 + len(anchors)]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
    begin = np.flatnonzero(new)
    closing = inside.copy()
    closing[:-1] &= ~inside[1:] | (anchors[1:] != anchors[:-1])
    end = np.flatnonzero(closing)
    anchor = anchors[begin]
    place = np.arange(reach)
    first_place = begin + (short[begin[:, None] + place] == anchor[:, None]).argmax(axis=1)
    last_place = end + reach - 1 - (short[end[:, None] + place[::-1]] == anchor[:, None]).argmax(axis=1)
    return text[begin], anchor, sequence(begin, end + window), begin - firsts[text[begin]], end - begin + 1, first_place != last_place


def _all_blocks(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                text, anchor, block, start, windows, loose = _blocks(texts, window)
                row = pa.array(text + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(anchor)), pa.array(signed(block)), *[batch.column(k).take(row) for k in _KEY],
                     pa.array(start), pa.array(windows), pa.array(loose)],
                    ["anchor", "block", *_KEY, "start", "windows", "loose"])

    schema = "anchor long, block long, row_key long, text_key long, start long, windows long, loose boolean"
    return _keyed(docs.select("doc_id", "text")).select("text", *_KEY).mapInArrow(cut, schema)


def _single_windows(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Hash, place and weight of each window in the blocks that ``places`` names."""
    listed = places.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "windows", "weight")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("places")
            for texts in slices(batch.column("text")):
                starts, ends, firsts = texts.words()
                sequence = SequenceHash(word_hashes(texts.data, starts, ends))
                own = column.slice(texts.first, texts.last - texts.first)
                blocks = own.flatten()
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                start, windows, weight = (blocks.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                which = np.repeat(np.arange(len(text)), windows)
                step = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = firsts[text[which]] + start[which] + step
                row = pa.array(text[which] + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(sequence(at, at + window))), *[batch.column(k).take(row) for k in _KEY],
                     pa.array(start[which] + step), pa.array(weight[which])], ["window", *_KEY, "start", "weight"])

    keyed = _keyed(docs.select("doc_id", "text")).select("text", *_KEY)
    return keyed.join(listed, _KEY).mapInArrow(cut, "window long, row_key long, text_key long, start long, weight long")


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where windows of ``window`` words begin that also begin somewhere else.

    Columns: ``row_key`` and ``text_key`` (the document's id and a hash of its text), ``start``
    (word, from 0) and ``windows`` (so many in a row).  Places of copies in the
    same document count.  All copies are counted before anything is joined, and
    of blocks that are alike only one goes on to the lookup of single windows, so
    a passage with a great many copies costs no more there than one with two.
    """
    ensure_checkpointing(docs.sparkSession)
    blocks = _all_blocks(docs, window)
    anchors = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("loose").alias("any_loose")).where("n > 1 or any_loose")
    shared = blocks.join(anchors.select("anchor"), "anchor").checkpoint()
    counted = shared.groupBy("anchor", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*_KEY, "start", "windows")).alias("one"), F.max("loose").alias("loose"))
    long_factors = shared.join(counted.where("n > 1").select("anchor", "block"), ["anchor", "block"]).select(*_KEY, "start", "windows")
    boundaries = counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("loose").alias("any_loose")).where("kinds > 1 or any_loose")
    to_look_up = counted.join(boundaries.select("anchor"), "anchor").select("one.*", F.least("n", F.lit(2)).cast("long").alias("weight"))
    single = _single_windows(docs, to_look_up, window).checkpoint()
    again = single.groupBy("window").agg(F.sum("weight").alias("n")).where("n > 1").select("window")
    short_factors = single.where("weight = 1").join(again, "window").select(*_KEY, "start", F.lit(1).cast("long").alias("windows"))
    return long_factors.union(short_factors)


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with each word cut from ``text`` that a repeated window covers; all copies go, the first one too.

    Adds ``n_words`` (before) and ``n_removed``, replacing columns of these
    names.  What stays of a text is unchanged, gaps included.  A null text stays
    null and has no words; texts of fewer than ``window`` words lose nothing.
    """
    if window < _ANCHOR_WORDS:
        raise ValueError(f"a window has at least {_ANCHOR_WORDS} words")
    spans = repeated_windows(docs, window).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    added = ("n_words", "n_removed")
    names = [c for c in docs.columns if c.lower() not in added]
    others = [c for c in names if c.lower() != "text"]
    packed = docs.select(F.struct(*[as_column(c) for c in others]).alias("row"), "doc_id", "text")
    joined = _keyed(packed).join(spans, _KEY, "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            spans = batch.column("spans")
            for texts in slices(batch.column("text")):
                starts, _, firsts = texts.words()
                own = spans.slice(texts.first, texts.last - texts.first)
                text = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, windows = (own.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
                begin = firsts[text] + start
                size = len(starts) + 1
                change = np.bincount(begin, minlength=size) - np.bincount(begin + windows - 1 + window, minlength=size)
                gone = np.cumsum(change)[:-1] > 0
                removed = np.concatenate([[0], np.cumsum(gone)])
                n_words.append(np.diff(firsts))
                n_removed.append(removed[firsts[1:]] - removed[firsts[:-1]])
                for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
                    low, high = texts.offsets[k], texts.offsets[k + 1]
                    if not n_removed[-1][k]:
                        kept.append(texts.data[low:high].tobytes())
                        continue
                    edges = np.concatenate([[low], starts[a + 1:b], [high]])  # the gap before the first word goes with it
                    keep = np.repeat(~gone[a:b], np.diff(edges))
                    kept.append(texts.data[low:high][keep].tobytes())
            text = pa.array(kept, pa.binary()).cast(pa.string())
            text = pc.if_else(batch.column("text").is_valid(), text, pa.scalar(None, pa.string()))
            counts = [pa.array(np.concatenate(n).astype(np.int64) if n else np.zeros(0, np.int64)) for n in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), text, *counts], ["row", "text", *added])

    row_type = joined.schema["row"].dataType
    schema = T.StructType([T.StructField("row", row_type), T.StructField("text", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in added]])
    return joined.mapInArrow(cut, schema).select(
        *[F.col("text").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in names], *added)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of each document, and a digest of the words that stay, joined by spaces."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_GAP), "")
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
