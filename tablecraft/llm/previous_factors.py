"""Removing later copies of repeated stretches of text, while the first copy stays.

What decides is the longest previous factor of each position: how far the text from
there on also stands at an earlier position.  In suffix order the best earlier match
of a position is its nearest neighbour, on either side, that begins earlier.

One suffix order of a whole collection would not fit any machine, so positions are
dealt to groups by content.  The window of bytes at each position belongs to the
short string in it with the lowest hash, its anchor.  Equal windows have equal
anchors, so all that can match meets in one group.  Neighbouring windows with one
anchor form a block; of equal blocks only the first is sorted, and the others go whole.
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
from tablecraft.llm._sketch import key_filter, may_hold
from tablecraft.llm._stored import stored
from tablecraft.llm._words import SequenceHash, Texts, mix, signed, slices
from tablecraft.llm.substrings import _lowest
from tablecraft.tables import read_table

_ANCHOR = 40
_SLICE = 1 << 20

#: Suffixes of about so many bytes are sorted together.
_SORTED = 1 << 20

#: An anchor with more different blocks is dealt on by single windows.
_MOST_BLOCKS = 5_000

_PLACE = ["row_key", "text_key", "start"]
_BYTE_CODES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = (1 << 63) - 1
_SPANS = "row_key long, text_key long, start long, windows long"


def _keyed(docs: DataFrame) -> DataFrame:
    """``text`` with what orders rows: the id (null last), then a hash of the text."""
    return docs.select("text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("row_key"),
                       F.xxhash64("text").alias("text_key"))


class Blocks:
    """The blocks of a slice of texts: ``text``, ``anchor``, first window ``begin`` and last one ``end`` (byte places in the slice).

    ``loose`` blocks hold their anchor more than once, so they may repeat a window within themselves.
    """

    def __init__(self, texts: Texts, window: int):
        self.texts, self.window = texts, window
        self.sequence = SequenceHash(_BYTE_CODES[texts.data])
        at = np.arange(max(0, len(texts.data) - _ANCHOR + 1))
        short = mix((self.sequence.sums[_ANCHOR:] - self.sequence.sums[:len(at)]) * self.sequence.back[:len(at)])
        reach = window - _ANCHOR + 1
        anchors = _lowest(short, reach)
        ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:len(anchors)]
        inside = at[:len(anchors)] + window <= ends
        change = np.ones(len(anchors) + 1, bool)
        change[1:-1] = (anchors[1:] != anchors[:-1]) | (ends[1:] != ends[:-1])
        self.begin = np.flatnonzero(inside & change[:-1])
        self.end = np.flatnonzero(inside & (change[1:] | ~np.append(inside[1:], False)))
        self.anchor = anchors[self.begin]
        self.text = np.searchsorted(texts.offsets, self.begin, "right") - 1
        place = np.arange(reach)
        first = self.begin + (short[self.begin[:, None] + place] == self.anchor[:, None]).argmax(axis=1)
        last = self.end + reach - 1 - (short[self.end[:, None] + place[::-1]] == self.anchor[:, None]).argmax(axis=1)
        self.loose = first != last

    def rows(self, batch: pa.RecordBatch, chosen: np.ndarray) -> dict[str, pa.Array]:
        """Anchor and place of the chosen blocks; ``start`` counts bytes of the text."""
        row = pa.array(self.text[chosen] + self.texts.first)
        return {"anchor": pa.array(signed(self.anchor[chosen])), "row_key": batch.column("row_key").take(row),
                "text_key": batch.column("text_key").take(row),
                "start": pa.array(self.begin[chosen] - self.texts.offsets[self.text[chosen]])}


def _all_blocks(docs: DataFrame, window: int, schema: str, rows_of) -> DataFrame:
    """Rows that ``rows_of(batch, blocks)`` makes of the blocks of all texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text"), _SLICE):
                yield pa.RecordBatch.from_pydict(rows_of(batch, Blocks(texts, window)))

    return _keyed(docs).mapInArrow(cut, schema)


def _ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank in byte order of the ``depth`` bytes (over 8) from each position on; equal strings share a rank.

    Ranks of strings of one length, taken two or more together, order longer strings.
    """
    rank, length = np.append(data, np.zeros(depth, np.uint8)).astype(np.uint64), 1
    while length < 8:
        rank = (rank[:-length] << np.uint64(8 * length)) | rank[length:]
        length *= 2
    rank = np.unique(rank, return_inverse=True)[1]
    while length < depth:
        size, joined, reach = len(rank), rank, length
        for _ in range(63 // size.bit_length() - 1):
            if reach < depth:
                at = min(reach, depth - length)
                joined = joined[:size - at] * size + rank[at:]
                reach = at + length
        rank, length = np.unique(joined, return_inverse=True)[1], reach
    return rank


def _previous_smaller(places: np.ndarray) -> np.ndarray:
    """For each item of a row, the index of the nearest item before it with a smaller value, -1 if there is none."""
    at = np.arange(len(places)) - 1
    left = np.flatnonzero(at >= 0)
    while len(left := left[(at[left] >= 0) & (places[at[left]] > places[left])]):
        at[left] = at[at[left]]
    return at


def stands_earlier(data: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Whether the longest previous factor of each of ``places`` reaches ``window`` bytes.

    ``places`` ascend and each has ``window`` bytes of ``data`` from there on; only
    they count as earlier positions.  Suffixes are compared as far as the window.
    """
    rank = _ranks(data, window)[places]
    order = np.argsort(rank, kind="stable")
    found = np.zeros(len(places), bool)
    before, after = _previous_smaller(order), len(order) - 1 - _previous_smaller(order[::-1])[::-1]
    for near in (before, after):
        real = np.flatnonzero((near >= 0) & (near < len(order)))
        found[order[real]] |= rank[order[real]] == rank[order[near[real]]]
    return found


def _runs(found: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of true flags within one group."""
    cut = group[1:] != group[:-1]
    first, last = found.copy(), found.copy()
    first[1:] &= ~found[:-1] | cut
    last[:-1] &= ~found[1:] | cut
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) - begin + 1


def _windows(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the blocks, and for each of their windows its block and its number there."""
    texts = rows["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts]) - window + 1
    block = np.repeat(np.arange(len(sizes)), sizes)
    return np.frombuffer(b"".join(texts), np.uint8), block, np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _places(rows: pa.Table, block: np.ndarray, within: np.ndarray) -> dict[str, pa.Array]:
    keys = {c: rows[c].to_numpy()[block] for c in _PLACE}
    return {c: pa.array(v + within if c == "start" else v) for c, v in keys.items()}


def _judged_in_order(blocks: DataFrame, window: int) -> DataFrame:
    """Windows of ``blocks`` that stand earlier, found in suffix order; partitions hold whole anchors."""
    def judged(rows: pa.Table) -> pa.RecordBatch:
        data, block, within = _windows(rows, window)
        found = stands_earlier(data, np.arange(len(block)) + block * (window - 1), window)
        begin, length = _runs(found, block)
        return pa.RecordBatch.from_pydict({**_places(rows, block[begin], within[begin]), "windows": pa.array(length)})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if held["bytes"].nbytes < _SORTED:
                continue
            anchor = held["anchor"].to_numpy()
            whole = np.flatnonzero(anchor != anchor[-1])
            if len(whole):
                yield judged(held.slice(0, int(whole[-1]) + 1))
                held = held.slice(int(whole[-1]) + 1)
        if held is not None and len(held):
            yield judged(held)

    return blocks.sortWithinPartitions("anchor", *_PLACE).mapInArrow(judge, _SPANS)


def _judged_alone(blocks: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very many blocks: each window forms a group of its own, whose first place stays."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            data, block, within = _windows(rows, window)
            at = np.arange(len(block)) + block * (window - 1)
            hashes = SequenceHash(_BYTE_CODES[data])(at, at + window)
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(rows["anchor"].to_numpy()[block]), "hash": pa.array(signed(hashes)),
                                              **_places(rows, block, within)})

    single = stored(blocks.mapInArrow(cut, "anchor long, hash long, row_key long, text_key long, start long"), "windows")
    return _later(single.withColumn("windows", F.lit(1).cast("long")), ["anchor", "hash"])


def _later(rows: DataFrame, key: list[str]) -> DataFrame:
    """Places of ``rows`` that are not the first of their key.

    A key with over a thousandth of all rows is looked up apart: there are at most
    a thousand of these, so every task gets them, and none gets all their rows.
    """
    place = F.struct(*_PLACE)
    firsts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    often = F.col("n") * 1000 >= rows.count()
    hot, rest = F.broadcast(firsts.where(often)), firsts.where(~often)
    joined = rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(rest, key))
    return joined.where(place != F.col("first")).select(*_PLACE, "windows")


def repeated_windows(docs: DataFrame, window: int = 100) -> DataFrame:
    """Windows of ``window`` bytes that also begin earlier: ``row_key``, ``text_key``, ``start`` (byte) and ``windows`` (so many in a row).

    Texts are read three times instead of being shuffled.  The first pass counts
    anchors, the second gathers the blocks of those seen twice, and the third the
    bytes of blocks that differ from others of their anchor.
    """
    def anchors(batch: pa.RecordBatch, found: Blocks) -> dict[str, pa.Array]:
        return {"anchor": pa.array(signed(found.anchor)), "n": pa.array(found.loose + 1)}

    seen = _all_blocks(docs, window, "anchor long, n long", anchors).groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = key_filter(seen.where("n > 1").select("anchor"))

    def blocks(batch: pa.RecordBatch, found: Blocks) -> dict[str, pa.Array]:
        chosen = np.flatnonzero(may_hold(repeated.value, found.anchor))
        begin, end = found.begin[chosen], found.end[chosen]
        return {**found.rows(batch, chosen), "block": pa.array(signed(found.sequence(begin, end + window))),
                "windows": pa.array(end - begin + 1), "loose": pa.array(found.loose[chosen])}

    gathered = stored(_all_blocks(docs, window, "anchor long, row_key long, text_key long, start long, block long, windows long, loose boolean", blocks), "blocks")
    kinds = gathered.groupBy("anchor", "block").agg(F.max("loose").alias("loose")).groupBy("anchor").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("loose").alias("loose"))
    differing = key_filter(kinds.where("kinds > 1 or loose").select("anchor"))

    def contents(batch: pa.RecordBatch, found: Blocks) -> dict[str, pa.Array]:
        chosen = np.flatnonzero(may_hold(differing.value, found.anchor))
        data = found.texts.data.tobytes()
        cut = [data[a:b + window] for a, b in zip(found.begin[chosen].tolist(), found.end[chosen].tolist())]
        return {**found.rows(batch, chosen), "bytes": pa.array(cut, pa.binary())}

    distinct = stored(_all_blocks(docs, window, "anchor long, row_key long, text_key long, start long, bytes binary", contents)
                      .groupBy("anchor", "bytes").agg(F.min(F.struct(*_PLACE)).alias("first")).select("anchor", "first.*", "bytes"), "block-texts")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > _MOST_BLOCKS).select("anchor")
    in_order = distinct.repartition("anchor").join(crowded, "anchor", "left_anti")
    return (_later(gathered, ["anchor", "block"]).unionByName(_judged_in_order(in_order, window))
            .unionByName(_judged_alone(distinct.join(crowded, "anchor", "left_semi"), window)))


def without_later_copies(docs: DataFrame, window: int = 100) -> DataFrame:
    """``docs`` with ``kept``: the bytes of ``text`` that no repeated stretch covers, except where it stands first.

    Each byte goes that lies in ``window`` bytes which also begin earlier: in a row
    with a smaller ``doc_id`` (a whole number, null last), or further up in the same
    text.  Repeats are judged on the texts as they come.  ``kept`` is binary, as a
    stretch may begin or end within a character.  Also added, replacing columns of
    the same names: ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    A null text has null ``kept`` and no bytes.  Rows alike in id and text count as
    one document; rows alike in id alone are ordered by a hash of the text.
    """
    if window < _ANCHOR + 8:
        raise ValueError(f"a window has at least {_ANCHOR + 8} bytes")
    spans = repeated_windows(docs, window).groupBy("row_key", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    names = [c for c in docs.columns if c.lower() not in added]
    packed = docs.select(F.struct(*[as_column(c) for c in names]).alias("row"), "doc_id", "text")
    keyed = packed.select("row", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("row_key"), F.xxhash64("text").alias("text_key"))
    joined = keyed.join(spans, ["row_key", "text_key"], "left").select("row", "spans")
    text_name = next(c for c in names if c.lower() == "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, spans = pc.struct_field(batch.column("row"), text_name), batch.column("spans")
            kept, counts = [], np.zeros((3, len(batch)), np.int64)
            for texts in slices(text, _SLICE):
                own = spans.slice(texts.first, texts.last - texts.first)
                of = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, windows = (own.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
                begin, size = texts.offsets[of] + start, len(texts.data) + 1
                change = np.bincount(begin, minlength=size) - np.bincount(begin + windows - 1 + window, minlength=size)
                gone = np.cumsum(change)[:-1] > 0
                for k, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:]), texts.first):
                    removed = gone[a:b]
                    kept.append(texts.data[a:b][~removed].tobytes())
                    counts[:, k] = b - a, removed.sum(), removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum()
            column = pc.if_else(text.is_valid(), pa.array(kept, pa.binary()), pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), column, *[pa.array(c) for c in counts]], ["row", *added])

    schema = T.StructType([T.StructField("row", joined.schema["row"].dataType), T.StructField("kept", T.BinaryType()),
                           *[T.StructField(c, T.LongType()) for c in added[1:]]])
    return joined.mapInArrow(cut, schema).select(*[F.col("row")[c].alias(c) for c in names], *added)


def documents_without_later_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and removed runs of each document, and a digest of the bytes that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.coalesce("kept", F.lit(b""))
    return without_later_copies(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(kept, 256).alias("kept_sha256"))
