"""Finding benchmark passages in documents, also where a few characters were changed.

A passage of m characters with k edits still shares at least m - q + 1 - k * q of
its q-grams with its copy, and all of them lie within k diagonals of each other (a
diagonal is the place in the document less the place in the passage).  Counting
shared q-grams in bands of diagonals that overlap by half leaves few places, and a
banded alignment settles each of them.  Excerpts without edits and short texts are
looked up by the hash of all their characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm._words import SequenceHash, Texts, mix, slices
from tablecraft.tables import read_table

_FILTER_BITS = 21
_ALIGN_AT_ONCE = 4096
_SHARED_AT_ONCE = 1 << 21

#: Patterns of up to so many characters are recognised as repetitions.
_LONGEST_PERIOD = 8
_NO_CHARACTER = np.uint32(0xFFFFFFFF)

#: Lower case of each character of the basic plane whose lower case is one character.
_LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32)
_IN_WORD = np.array([chr(c).isalnum() for c in range(1 << 16)])


@dataclass(frozen=True)
class Matching:
    """What counts as a copy.

    Any ``excerpt`` characters in a row of a benchmark text do, and so does a whole
    passage with a few edits.  Texts of up to ``passage`` characters are compared whole; longer ones in
    passages of that length, each beginning half a passage after the last.
    ``edits`` is the share of a passage's characters that may differ.  Benchmark
    texts under ``shortest`` characters count only unchanged and as whole words.
    """

    q: int = 10
    edits: float = 0.08
    passage: int = 200
    shortest: int = 40
    excerpt: int = 50

    def __post_init__(self):
        if not self.shortest <= self.excerpt <= self.passage // 2:
            raise ValueError("an excerpt must be as long as the shortest passage and fit into the overlap of two")
        if self.shortest - self.q + 1 - int(self.shortest * self.edits) * self.q < 1:
            raise ValueError("with so many edits the shortest passage need not share a single q-gram")


def _plain(codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters in lower case with one space for each gap, each text's begin, and where each one stood."""
    codes = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes)
    gap = (codes <= 32) | (codes == 0xA0)
    first = np.ones(len(codes), bool)
    first[1:] = ~gap[:-1]
    first[begins[:-1][begins[:-1] < len(codes)]] = True
    kept = np.flatnonzero(~gap | first)
    return np.where(gap[kept], np.uint32(32), codes[kept]), np.searchsorted(kept, begins), kept


def _without_repetitions(codes: np.ndarray, begins: np.ndarray, window: int) -> np.ndarray:
    """Places of the characters that stay when long repetitions of a short pattern are cut down.

    Whole patterns are taken from the middle, and over ``window`` characters stay, so
    every stretch of up to so many characters can still be found.
    """
    stays = np.ones(len(codes), bool)
    for period in range(1, _LONGEST_PERIOD + 1):
        if len(codes) <= window + period:
            break
        same = np.zeros(len(codes) + 1, bool)
        same[period:-1] = codes[period:] == codes[:-period]
        for k in range(period):  # a pattern does not go on in the next text
            same[np.minimum(begins + k, len(codes))] = False
        edges = np.flatnonzero(same[1:] != same[:-1]) + 1
        first, end = edges[::2], edges[1::2]
        spare = (end - first - 2 * window) // period * period
        for at, n in zip((first + window)[spare > 0].tolist(), spare[spare > 0].tolist()):
            if stays[at:at + n].all():  # else a shorter pattern has already cut it down
                stays[at:at + n] = False
    return np.flatnonzero(stays)


def _characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    return codes, heads[texts.offsets]


def _hashed(codes: np.ndarray) -> SequenceHash:
    return SequenceHash(mix(codes.astype(np.uint64) + np.uint64(1)))


def _grams(hashed: SequenceHash, q: int) -> np.ndarray:
    at = np.arange(max(0, len(hashed.sums) - q))
    return hashed(at, at + q)


class Lookup:
    """Stretches of one length by hash, each with its numbers; a number that has a stretch many times has it once here."""

    def __init__(self, grams: np.ndarray, numbers: np.ndarray):
        order = np.lexsort((numbers, grams))
        grams, numbers = grams[order], numbers[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (numbers[1:] != numbers[:-1])
        self.grams, self.numbers = grams[new], numbers[new]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def __call__(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``grams`` that are held, with every number held there."""
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(at, n), self.numbers[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]


@dataclass
class PassageIndex:
    """The q-grams of a block of benchmark passages: by gram, the passages and places that hold it."""

    how: Matching
    items: np.ndarray
    codes: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        hashed, short = _hashed(self.codes), self.lengths < self.how.shortest
        self.exact = {int(n): Lookup(_grams(hashed, n)[self.begins[own]], self.items[own])
                      for n in np.unique(self.lengths[short]) for own in [np.flatnonzero(self.lengths == n)]}
        n = np.maximum(0, self.lengths - self.how.excerpt + 1)
        own = np.repeat(np.arange(len(n)), n)
        if len(own):
            at = self.begins[own] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            self.exact[self.how.excerpt] = Lookup(_grams(hashed, self.how.excerpt)[at], self.items[own])
        q, n = self.how.q, np.where(short, 0, self.lengths - self.how.q + 1)
        self.budgets = (self.lengths * self.how.edits).astype(np.int64)
        self.reach = int((self.lengths + self.budgets).max(initial=0)) + 1  # a copy is shorter than this
        passage = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        grams = _grams(hashed, q)[self.begins[passage] + offset]
        order = np.argsort(grams, kind="stable")
        self.passage, self.offset = passage[order].astype(np.int32), offset[order].astype(np.int32)
        self.grams, firsts = np.unique(grams[order], return_index=True)
        self.firsts = np.append(firsts, len(grams))
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def unchanged(self, codes: np.ndarray, hashed: SequenceHash, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, begin and end of the longest excerpt of each item in each text, and of each short item."""
        for length, lookup in self.exact.items():
            at, item = lookup(_grams(hashed, length))
            text = np.searchsorted(begins, at, "right") - 1
            fits = at + length <= begins[text + 1]
            if length < self.how.shortest:
                word = np.append(_IN_WORD[np.minimum(codes, len(_IN_WORD) - 1)], False)
                fits &= ~((at > begins[text]) & word[at - 1] & word[at])
                fits &= ~((at + length < begins[text + 1]) & word[at + length - 1] & word[np.minimum(at + length, len(codes))])
            text, item, at = np.unique(np.stack([text[fits], item[fits], at[fits]]), axis=1)
            cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(at) != 1)) + 1
            firsts, lasts = np.append(0, cuts)[:len(at)], np.append(cuts, len(at))[:len(at)] - 1
            longest = np.lexsort((firsts - lasts, item[firsts], text[firsts]))
            firsts, lasts = firsts[longest], lasts[longest]
            new = np.ones(len(firsts), bool)
            new[1:] = (np.diff(text[firsts]) != 0) | (np.diff(item[firsts]) != 0)
            yield from zip(*(c.tolist() for c in (text[firsts[new]], item[firsts[new]], at[firsts[new]], at[lasts[new]] + length)))

    def shared(self, hashed: SequenceHash) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every q-gram that a text shares with a passage: its place, the passage and the place there.

        They come in pieces of about ``_SHARED_AT_ONCE``, in the order of the text.
        Each piece takes up the last places of the one before, so that every copy of
        a passage lies whole in one of them.
        """
        grams = _grams(hashed, self.how.q)
        if not len(self.grams):
            return
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[which] == grams[at]
        at, which = at[hit], which[hit]
        n = self.firsts[which + 1] - self.firsts[which]
        so_far, begin = np.cumsum(n), 0
        while begin < len(at):
            full = int(np.searchsorted(so_far, so_far[begin] + _SHARED_AT_ONCE))
            end = max(full, int(np.searchsorted(at, at[begin] + 2 * self.reach)))
            own = slice(begin, end)
            posting = np.arange(n[own].sum()) + np.repeat(self.firsts[which[own]] - np.cumsum(n[own]) + n[own], n[own])
            yield np.repeat(at[own], n[own]), self.passage[posting].astype(np.int64), self.offset[posting].astype(np.int64)
            begin = end if end >= len(at) else int(np.searchsorted(at, at[end] - self.reach))

    def bands(self, codes: np.ndarray, hashed: SequenceHash) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the first diagonals of bands that hold enough shared q-grams for the edit budget."""
        longest = int(self.lengths.max(initial=0))
        span, found = len(codes) + 2 * longest + 2, [np.zeros(0, np.int64)]
        for at, passage, offset in self.shared(hashed):
            keys = passage * span + (at - offset + longest) // (self.budgets[passage] + 1)
            keys, n = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
            passage = keys // span
            found.append(keys[n >= self.lengths[passage] - self.how.q + 1 - self.budgets[passage] * self.how.q])
        passage, band = np.divmod(np.unique(np.concatenate(found)), span)
        return passage, band * (self.budgets[passage] + 1) - longest

    def aligned(self, codes: np.ndarray, begins: np.ndarray, passage: np.ndarray, diagonal: np.ndarray):
        """Fewest edits of each passage against the text along its band, and the place where that alignment ends.

        An alignment begins and ends at any place of the band but stays in one text.
        """
        lengths, budgets = self.lengths[passage], self.budgets[passage]
        offsets = np.arange(2 * (int(budgets.max(initial=0)) + 1))
        middle = np.clip(diagonal + budgets + lengths // 2, 0, max(len(codes) - 1, 0))
        text = np.searchsorted(begins, middle, "right") - 1
        low, high = begins[text][:, None], begins[text + 1][:, None]
        cost = np.zeros((len(passage), len(offsets)), np.int32)
        cost[:, :] = np.where(offsets >= 2 * (budgets[:, None] + 1), 1 << 20, 0)
        best, end = np.full(len(passage), 1 << 20), np.zeros(len(passage), np.int64)
        for i in range(int(lengths.max(initial=0))):
            at = diagonal[:, None] + i + offsets
            inside = (at >= low) & (at < high)
            read = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], _NO_CHARACTER)
            expected = self.codes[np.minimum(self.begins[passage] + i, len(self.codes) - 1)][:, None]
            step = cost + (read != expected)
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = (np.minimum.accumulate(step - offsets, axis=1) + offsets).astype(np.int32)
            over = np.flatnonzero(lengths == i + 1)
            where = cost[over].argmin(axis=1)
            best[over], end[over] = cost[over, where], diagonal[over] + i + 1 + where
        return best, np.clip(end, low[:, 0], high[:, 0]), text

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, benchmark item, first character, length and edits of the best copy of each item in each text."""
        for texts in slices(column):
            if not len(texts.data):
                continue
            codes, begins, kept = _plain(*_characters(texts))
            stays = _without_repetitions(codes, begins, self.reach)
            codes, begins, kept = codes[stays], np.searchsorted(stays, begins), kept[stays]
            hashed = _hashed(codes)
            passage, diagonal = self.bands(codes, hashed)
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            for k in range(0, len(passage), _ALIGN_AT_ONCE):
                some = passage[k:k + _ALIGN_AT_ONCE]
                edits, end, text = self.aligned(codes, begins, some, diagonal[k:k + _ALIGN_AT_ONCE])
                for j in np.flatnonzero(edits <= self.budgets[some]):
                    start = max(int(end[j] - self.lengths[some[j]]), int(begins[text[j]]))
                    first = int(kept[begins[text[j]]])
                    place = (int(edits[j]), int(kept[start]) - first, int(kept[end[j] - 1]) + 1 - int(kept[start]))
                    key = (texts.first + int(text[j]), int(self.items[some[j]]))
                    found[key] = min(found.get(key, place), place)
            for text, item, start, end in self.unchanged(codes, hashed, begins):
                place = (0, int(kept[start] - kept[begins[text]]), int(kept[end - 1] + 1 - kept[start]))
                found.setdefault((texts.first + text, item), place)
            for (row, item), (edits, start, length) in sorted(found.items()):
                yield row, item, start, length, edits


def passage_indexes(benchmark: DataFrame, how: Matching = Matching(), block_chars: int = 2_000_000) -> Iterator[tuple[list, PassageIndex]]:
    """Indexes of all benchmark texts in blocks of about ``block_chars`` characters, each with its item ids.

    The block size bounds what is held by the driver at once and sent to each task.
    """
    ids: list = []
    items, parts, size = [], [], 0

    def index() -> tuple[list, PassageIndex]:
        lengths = np.array([len(p) for p in parts], np.int64)
        return ids, PassageIndex(how, np.array(items), np.concatenate(parts), np.cumsum(lengths) - lengths, lengths)

    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        codes = np.frombuffer(row["text"].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _plain(codes, np.array([0, len(codes)]))[0]
        solid = np.flatnonzero(codes != 32)
        if not len(solid):
            continue
        codes = codes[solid[0]:solid[-1] + 1]
        half = how.passage // 2
        last = max(0, len(codes) - how.passage)
        cuts = [codes[a:a + how.passage] for a in sorted({*range(0, last, half), last})]
        items += [len(ids)] * len(cuts)
        parts += cuts
        ids.append(row["item_id"])
        size += sum(map(len, cuts))
        if size >= block_chars:
            yield index()
            ids, items, parts, size = [], [], [], 0
    if parts:
        yield index()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, how: Matching = Matching()) -> DataFrame:
    """One row per document and benchmark item of which it holds a copy.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``length`` (characters of the
    copy in the text, give or take the edits) and ``edits``.  Case and the width
    of gaps do not count.  Null and empty texts match nothing; repeated documents
    and repeated items each give their rows.  Documents are read once for each
    block of the benchmark and never shuffled.
    """
    spark, narrow = docs.sparkSession, docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, start long, length long, edits int"

    def scan(ids: list, index: PassageIndex) -> DataFrame:
        sent = spark.sparkContext.broadcast((ids, index))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, index = sent.value
            for batch in batches:
                rows = list(index.find(batch.column("text")))
                row, item, start, length, edits = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())),
                     pa.array([ids[k] for k in item], id_type), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "start", "length", "edits"])

        return narrow.mapInArrow(found, schema)

    id_type = pa.int64() if benchmark.schema["item_id"].dataType.simpleString() == "bigint" else None
    scans = [scan(*block) for block in passage_indexes(benchmark, how)]
    return reduce(DataFrame.unionAll, scans) if scans else spark.createDataFrame([], schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, how: Matching = Matching()) -> DataFrame:
    """``docs`` without the rows that hold a copy of a benchmark passage; all columns stay, nothing is shuffled."""
    for ids, index in passage_indexes(benchmark, how):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in sent.value.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark text, the text's item and where it stands."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
