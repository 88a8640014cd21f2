"""A probabilistic suffix tree over words that scores texts.

The tree predicts each word from the longest stretch of one or two preceding words
that it keeps.  A stretch is kept if it predicts the next words better than the
stretch without its first word does; each occurrence is judged by the others alone.
The chances after a kept stretch are smoothed towards those after the shorter one, and
without any stretch towards how often each word occurs.

Neither tree nor counts are ever held in one place.  Texts are dealt into chunks.  Each
chunk sends the counts of its stretches, packed by ranges of their hashes; every range
is added up by itself, and the totals go back to the chunks that asked.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.llm._words import lower_ascii, mix, slices, word_hashes
from tablecraft.tables import read_table

#: Texts are dealt into chunks of about so many bytes; a task holds one chunk at a time.
CHUNK_BYTES = 12 << 20

_SLICE = 2 << 20
_END = np.uint64(0)
_ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

#: Gains are added up in whole steps of so many to a nat, so that their order does not matter.
_STEPS = 10_000

Chances = Callable[[np.ndarray], np.ndarray]

_BLOCKS = "chunk long, part long, size long, places binary, numbers binary"
_TOTALS = "chunk long, part long, size long, numbers binary, kinds long, tokens long"


@dataclass(frozen=True)
class Smoothing:
    """How many occurrences the chances after the next shorter stretch weigh, for stretches of one and two words."""

    one_word: float = 300.0
    two_words: float = 10.0


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers without the high bytes that none of them needs, bytes of equal rank together, in short codes."""
    used = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    codes = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    planes = np.ascontiguousarray(numbers.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :used].T
    return codes.compress(planes.tobytes()) + codes.flush()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    if size:
        planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(-1, size)
        out[:, :len(planes)] = planes.T
    return out.view("<u8").ravel()


def _folded(numbers: np.ndarray) -> np.ndarray:
    """Signed whole numbers as unsigned ones that stay small."""
    return ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)


def _unfolded(numbers: np.ndarray) -> np.ndarray:
    return (numbers >> np.uint64(1)).view(np.int64) ^ -(numbers & np.uint64(1)).view(np.int64)


class Chunk:
    """Tokens of a chunk's texts: the words of each text, then its end, with the keys of the stretches that end there.

    ``word``, ``pair`` and ``triple`` give each token's place in ``keys``, which is
    sorted.  The end of one text stands before the first word of another; only that
    first word has no triple, and its ``triple`` is its ``pair``.  Keys are hashes of ``bits`` bits.
    """

    def __init__(self, text: pa.Array, learned: np.ndarray, bits: int):
        hashes, sizes = [], []
        for texts in slices(text, _SLICE):
            starts, ends, firsts = texts.words()
            words, n = word_hashes(lower_ascii(texts.data), starts, ends), np.diff(firsts)
            token = np.full(len(words) + len(n), _END, np.uint64)
            token[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words
            hashes.append(token)
            sizes.append(n + 1)
        token, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.learned = learned[self.text]
        self.first = np.zeros(len(token), bool)
        self.first[np.cumsum(self.sizes) - self.sizes] = True
        before = np.roll(token, 1)
        before[self.first] = _END
        pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + token + np.uint64(1))
        triple = np.where(self.first, pair, mix(np.roll(pair, 1) * np.uint64(0xD6E8FEB86659FD93) + token + np.uint64(2)))
        # The lowest bit tells words from longer stretches.
        short = np.uint64(64 - bits)
        every = [mix(token + np.uint64(3)) >> short & ~np.uint64(1), pair >> short | np.uint64(1), triple >> short | np.uint64(1)]
        self.keys, places = np.unique(np.concatenate(every), return_inverse=True)
        self.word, self.pair, self.triple = places.astype(np.int32).reshape(3, -1)
        end = mix(np.array([3], np.uint64)) >> short & ~np.uint64(1)
        self.after_one = np.roll(self.word, 1)
        self.after_one[self.first] = np.searchsorted(self.keys, end)[0]
        self.after_two = np.roll(self.pair, 1)

    def counts(self) -> np.ndarray:
        """How often each key occurs in the texts to learn from."""
        longer = self.learned & ~self.first
        return sum(np.bincount(of, minlength=len(self.keys)) for of in (self.word[self.learned], self.pair[self.learned], self.triple[longer]))

    def chances(self, n: np.ndarray, kinds: int, tokens: int, how: Smoothing, own: int = 0) -> tuple[np.ndarray, Chances, Chances]:
        """Each token's chance by itself, and what refines a chance by the word and by the two words before.

        ``n`` are the counts of all keys, and ``own`` is 1 to leave each token itself out of them.
        """
        def refined(stretch: np.ndarray, context: np.ndarray, weight: float) -> Chances:
            seen, times = np.maximum(n[stretch] - own, 0), np.maximum(n[context] - own, 0)
            return lambda shorter: (seen + weight * shorter) / (times + weight)

        alone = (np.maximum(n[self.word] - own, 0) + 0.1) / (tokens + 0.1 * (kinds + 1))
        return alone, refined(self.pair, self.after_one, how.one_word), refined(self.triple, self.after_two, how.two_words)

    def contexts(self, n: np.ndarray) -> np.ndarray:
        """Places of the keys that stand before a token and were seen more than once."""
        used = np.zeros(len(self.keys), bool)
        used[self.after_one] = used[self.after_two[~self.first]] = True
        return np.flatnonzero(used & (n > 1))

    def gains(self, n: np.ndarray, kinds: int, tokens: int, how: Smoothing) -> np.ndarray:
        """What each key saves as a context over the next shorter one in the texts to learn from."""
        alone, after_one, after_two = self.chances(n, kinds, tokens, how, 1)
        one = after_one(alone)
        two = after_two(one)
        longer = self.learned & ~self.first
        saved = np.zeros(len(self.keys))
        for of, context, better, worse in ((self.learned, self.after_one, one, alone), (longer, self.after_two, two, one)):
            steps = np.rint(_STEPS * np.log(better[of] / worse[of]))
            saved += np.bincount(context[of], steps, len(self.keys))
        return saved.astype(np.int64)

    def scores(self, n: np.ndarray, kept: np.ndarray, kinds: int, tokens: int, how: Smoothing) -> dict[str, np.ndarray]:
        """Sums over each text; ``kept`` tells which keys are contexts of the tree."""
        alone, after_one, after_two = self.chances(n, kinds, tokens, how)
        chance = np.where(kept[self.after_one], after_one(alone), alone)
        chance = np.where(kept[self.after_two] & ~self.first, after_two(chance), chance)
        return {"n_tokens": self.sizes, "n_known": np.bincount(self.text, n[self.word] > 0).astype(np.int64),
                "train_tokens": np.full(len(self.sizes), tokens),
                "base_score": np.bincount(self.text, np.log10(alone)), "score": np.bincount(self.text, np.log10(chance))}


def _starts(parts: int, bits: int) -> np.ndarray:
    """Where each of ``parts`` ranges of hashes starts, and the end: even numbers, so that a key's lowest bit can be told from its distance."""
    return np.arange(parts + 1, dtype=np.uint64) * np.uint64(-(-(1 << bits) // (2 * parts)) * 2)


def _blocks(chunk: pa.Scalar, starts: np.ndarray, places: np.ndarray, numbers: np.ndarray) -> pa.Table:
    """A chunk's sorted places and their numbers, one row for each range between ``starts``; places are told from the start of theirs."""
    cuts, parts = np.searchsorted(places, starts), len(starts) - 1
    between = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return pa.table({
        "chunk": pa.array([chunk.as_py()] * parts, pa.int64()), "part": pa.array(np.arange(parts)), "size": pa.array(np.diff(cuts)),
        "places": pa.array([_packed(np.diff(places[a:b], prepend=starts[i])) for i, (a, b) in enumerate(between)], pa.binary()),
        "numbers": pa.array([_packed(_folded(numbers[a:b])) for a, b in between], pa.binary())})


def _opened(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of all blocks, one block after the other."""
    sizes = blocks["size"].to_pylist()
    places = np.concatenate([np.cumsum(_unpacked(k.as_py(), n), dtype=np.uint64) for k, n in zip(blocks["places"], sizes)])
    return places, np.concatenate([_unfolded(_unpacked(k.as_py(), n)) for k, n in zip(blocks["numbers"], sizes)])


def _totals(counts: pa.Table, gains: pa.Table | None = None) -> pa.Table:
    """For each block of a range the counts of its keys over all blocks, and how many words the range holds and their sum.

    The lowest bit of a number tells whether the key's ``gains`` add up to more than
    nothing; their places are those of the keys in the same chunk's block of counts.
    """
    keys, numbers = _opened(counts)
    cuts = np.cumsum([0, *counts["size"].to_pylist()])
    different, place = np.unique(keys, return_inverse=True)
    sums = np.bincount(place, numbers, len(different)).astype(np.int64)
    words = sums[(different & np.uint64(1) == 0) & (sums > 0)]
    back = sums << 1
    if gains is not None:
        begin = dict(zip(counts["chunk"].to_pylist(), cuts.tolist()))
        places, saved = _opened(gains)
        at = places.view(np.int64) + np.repeat([begin[chunk] for chunk in gains["chunk"].to_pylist()], gains["size"].to_numpy())
        back |= np.bincount(place[at], saved, len(different)) > 0
    back, n = back.view(np.uint64)[place], len(counts)
    return pa.table({
        "chunk": counts["chunk"], "part": counts["part"], "size": counts["size"],
        "numbers": pa.array([_packed(back[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        "kinds": pa.array(np.full(n, len(words))), "tokens": pa.array(np.full(n, words.sum()))})


def _received(totals: pa.Table) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Counts of the chunk's keys in their order, which of them gain as contexts, and the numbers of different and of all words."""
    own = totals.sort_by("part")
    numbers = np.concatenate([_unpacked(k.as_py(), n) for k, n in zip(own["numbers"], own["size"].to_pylist())])
    gaining = numbers & np.uint64(1) == 1
    numbers >>= np.uint64(1)
    return numbers.view(np.int64), gaining, pc.sum(own["kinds"]).as_py(), pc.sum(own["tokens"]).as_py()


def score_texts(docs: DataFrame, learned: Column, how: Smoothing = Smoothing(), chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add log10 probabilities of ``text`` to ``docs``: ``score`` by the tree, ``base_score`` by word counts alone.

    Both learn from the rows where ``learned`` is true, and score every row.  Also
    adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training) and
    ``train_tokens``; all replace columns of these names.  A null is an empty text,
    which is one end.  Repeated rows count each time.  With nothing to learn from,
    every token is the one unseen word, and scores are 0.

    Chunks follow from what a row holds, so rows must not be equal in every column in masses.  Scores do not depend on chunks.
    """
    kept = [c for c in docs.columns if c.lower() not in _ADDED]
    text = next(c for c in kept if c.lower() == "text")
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")) + F.lit(16))).first()[0] or 0
    chunks = int(size // chunk_bytes) + 1
    # Hashes grow with the input, so that an unseen stretch hardly ever takes another one's count.
    bits = min(62, max(40, int(size).bit_length() + 18))
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    dealt = docs.select(F.pmod(F.xxhash64(row), F.lit(chunks)).alias("chunk"), row.alias("row"), F.coalesce(learned, F.lit(False)).alias("learned"))
    schema = StructType([dealt.schema["row"]]).add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long")

    def chunk_of(own: pa.Table) -> Chunk:
        return Chunk(pc.struct_field(own["row"].combine_chunks(), text), own["learned"].to_numpy(), bits)

    starts = _starts(chunks, bits)

    def count(own: pa.Table) -> pa.Table:
        chunk = chunk_of(own)
        return _blocks(own["chunk"][0], starts, chunk.keys, chunk.counts())

    def judge(own: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = chunk_of(own)
        n, _, kinds, tokens = _received(totals)
        used = chunk.contexts(n)
        return _blocks(own["chunk"][0], np.searchsorted(chunk.keys, starts).astype(np.uint64), used.astype(np.uint64),
                       chunk.gains(n, kinds, tokens, how)[used])

    def score(own: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = chunk_of(own)
        n, kept, kinds, tokens = _received(totals)
        return pa.table({"row": own["row"], **{k: pa.array(v) for k, v in chunk.scores(n, kept, kinds, tokens, how).items()}})

    texts = dealt.groupBy("chunk")
    counts = texts.applyInArrow(count, _BLOCKS).groupBy("part")
    totals = counts.applyInArrow(lambda own: _totals(own), _TOTALS)
    gains = texts.cogroup(totals.groupBy("chunk")).applyInArrow(judge, _BLOCKS).groupBy("part")
    judged = counts.cogroup(gains).applyInArrow(lambda own, gained: _totals(own, gained), _TOTALS)
    scored = texts.cogroup(judged.groupBy("chunk")).applyInArrow(score, schema.add("base_score", "double").add("score", "double"))
    return scored.select(*[F.col("row")[c].alias(c) for c in kept], *_ADDED)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by a model of nine folds in ten, with the tenth marked."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", *_ADDED)
