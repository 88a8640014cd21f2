"""Mining word phrases that occur together more often than their parts suggest.

Every word begins one record with the words after it.  Records are dealt by their
beginnings in packed blocks, so all that begin with one phrase meet, and one pass
over them counts phrases of every length.  The counts are then kept in two orders: by
words from the front, where the beginnings of a phrase come right before it, and by
words from the back, where its endings do.  One pass over each gives a phrase the
counts of all its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm._sketch import key_filter, may_hold
from tablecraft.llm._stored import stored
from tablecraft.llm._words import SequenceHash, Texts, lower_ascii, mix, signed, slices, word_hashes
from tablecraft.tables import read_table

MOST_WORDS = 4
_SLICE = 2 << 20
#: Records are dealt to so many parts.  The number is fixed, so there are only as many more blocks as texts.
_PARTS = 1 << 14
#: A task holds about so many bytes of records at once.
_HELD = 16 << 20
#: A word is very common if it makes up more than one in so many of all words.
_COMMON = 1000
_BLOCKS = "part long, lang string, words binary, sizes binary, numbers binary"
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True


class _Words:
    """The words of a slice of texts in lower case, end to end, each with a space after it."""

    def __init__(self, texts: Texts, languages: pa.Array):
        data = lower_ascii(texts.data)
        starts, ends, firsts = texts.words(_GAP)
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
        self.follows = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        coded = languages.slice(texts.first, texts.last - texts.first).dictionary_encode()
        self.names = coded.dictionary.to_pylist()
        self.language = coded.indices.to_numpy()[text]
        # Mixed once more: otherwise "es" in German (de) and "de" in Spanish (es) would have one hash.
        tongue = mix(np.array([_hash_of(name) for name in self.names], np.uint64))
        self.hashes = word_hashes(data, starts, ends) + tongue[self.language]
        sizes = ends - starts + 1
        self.at = np.concatenate([[0], np.cumsum(sizes)])
        self.bytes = _joined(data, starts, sizes)
        self.bytes[self.at[1:] - 1] = 32

    def named(self, which: np.ndarray) -> pa.Array:
        """The language, a tab and the word, for each of ``which``."""
        names = [name.encode() + b"\t" for name in self.names]
        name_at = np.concatenate([[0], np.cumsum([len(n) for n in names])])
        source = np.concatenate([np.frombuffer(b"".join(names), np.uint8), self.bytes])
        language = self.language[which]
        begin = np.stack([name_at[language], self.at[which] + name_at[-1]], axis=1).ravel()
        size = np.stack([name_at[language + 1] - name_at[language], self.at[which + 1] - self.at[which] - 1], axis=1).ravel()
        return _binary(_joined(source, begin, size), np.cumsum(size)[1::2]).cast(pa.string())


def _joined(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``data`` end to end; what lies beyond its end is undefined."""
    ends = np.cumsum(size)
    return data.take(np.arange(size.sum()) + np.repeat(begin - (ends - size), size), mode="clip")


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def _hash_of(name: str) -> int:
    data = np.frombuffer(name.encode(), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def _per_slice(docs: DataFrame, schema: str, rows_of) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text"), _SLICE):
                yield pa.RecordBatch.from_pydict(rows_of(_Words(texts, batch.column("lang"))))

    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(read, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``hash`` and ``n`` for all words of ``docs``."""
    def rows(words: _Words) -> dict[str, pa.Array]:
        hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        return {"record": words.named(first), "hash": pa.array(signed(hashes)), "n": pa.array(n)}

    counted = _per_slice(docs, "record string, hash long, n long", rows).groupBy("record", "hash").agg(F.sum("n").alias("n"))
    # Words hold no tab, so the last one ends the language.
    return counted.select(F.regexp_extract("record", r"(?s)^(.*)\t", 1).alias("lang"), F.substring_index("record", "\t", -1).alias("word"), "hash", "n")


def _blocks(words: _Words, first: np.ndarray, count: np.ndarray, common: np.ndarray) -> dict[str, pa.Array]:
    """Records of ``count`` words from each of ``first`` on, packed by part and language.

    A record is dealt by its first two words.  If they are very common, the third
    decides as well, and the fourth if that one is, too: no part gets all records
    that begin with "of the".  The rest of ``part`` by three tells how many words
    decided, less two.
    """
    content = SequenceHash(words.hashes)
    _, one, n = np.unique(content(first, first + count), return_index=True, return_counts=True)
    first, count = first[one], count[one]
    place = np.searchsorted(common, words.hashes)
    usual = np.append(np.append(common, np.uint64(0))[place] == words.hashes, [False, False])
    both = usual[first] & usual[first + 1]
    more = both.astype(np.int64) + (both & usual[first + 2])
    part = (content(first, first + np.minimum(count, more + 2)) % np.uint64(_PARTS)).astype(np.int64) * 3 + more
    block = part * len(words.names) + words.language[first]
    order = np.argsort(block)
    first, count, block = first[order], count[order], block[order]
    last = np.flatnonzero(np.append(block[1:] != block[:-1], [True] * (len(block) > 0)))
    size = words.at[first + count] - words.at[first]
    return {"part": pa.array(block[last] // len(words.names)),
            "lang": pa.array(words.names, pa.string()).take(pa.array(block[last] % len(words.names))),
            "words": _binary(_joined(words.bytes, words.at[first], size), np.cumsum(size)[last]),
            "sizes": _binary(count.astype(np.uint8), last + 1),
            "numbers": _binary(n[order].astype(np.int32).view(np.uint8), 4 * (last + 1))}


def _whole_parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, int]]:
    """Blocks in tables of whole parts, and the part that is not whole because it alone exceeds ``most`` bytes, or -1."""
    held, size, cut = [], 0, -1
    for batch in batches:
        step = max(1, len(batch) * most // max(1, 4 * batch.nbytes))
        for at in range(0, len(batch), step):
            held.append(batch.slice(at, step))
            size += held[-1].nbytes
            if size < most:
                continue
            table = pa.Table.from_batches(held)
            part = table["part"].to_numpy()
            begin = int(np.searchsorted(part, part[-1]))
            if not begin:
                cut, begin = int(part[-1]), len(part)
            yield table.slice(0, begin), cut
            held = table.slice(begin).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held), cut


def _content(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and how many each row has."""
    column = column.cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], np.diff(offsets)


def _counted(blocks: pa.Table, cut: int, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases at the beginning of records.

    Rare phrases are left out, except where other records may begin with them: in
    the part ``cut``, and where more words than the phrase has decided the part.
    """
    data, _ = _content(blocks["words"])
    count, rows = _content(blocks["sizes"])
    n = _content(blocks["numbers"])[0].copy().view(np.int32).astype(np.int64)
    coded = blocks["lang"].combine_chunks().dictionary_encode()
    language = np.repeat(coded.indices.to_numpy(), rows)
    part = np.repeat(blocks["part"].to_numpy(), rows)
    end = np.flatnonzero(data == 32) + 1
    word = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[:-1]
    begin = np.concatenate([[0], end])
    hashes = np.concatenate([word_hashes(data[begin[a]:begin[b]], begin[a:b] - begin[a], end[a:b] - begin[a])
                             for a, b in _stretches(end, _SLICE)])
    has, prefix = np.arange(len(word)), mix(language.astype(np.uint64) + np.uint64(1)) + hashes[word]
    for k in range(2, MOST_WORDS + 1):
        long = count[has] >= k
        has = has[long]
        if not len(has):
            return
        prefix = mix(prefix[long]) + hashes[word[has] + k - 1]
        order = np.argsort(prefix)
        has, prefix = has[order], prefix[order]
        new = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        total, one = np.add.reduceat(n[has], new), has[new]
        chosen = (total >= least) | (part[one] == cut) | (part[one] % 3 + 2 > k)
        one = one[chosen]
        size = end[word[one] + k - 1] - begin[word[one]]
        phrases = _binary(_joined(data, begin[word[one]], size), np.cumsum(size)).cast(pa.string())
        yield pa.RecordBatch.from_pydict({"lang": coded.dictionary.take(pa.array(language[one])), "phrase": phrases, "n": pa.array(total[chosen])})
        # A longer phrase occurs no more often than its beginning.
        stay = np.repeat(chosen, np.diff(np.append(new, len(has))))
        has, prefix = has[stay], prefix[stay]


def _stretches(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First and last index (exclusive) of runs of words of about ``most`` bytes."""
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, "right")))
        yield first, last
        first = last


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words`` (an array) and ``n`` of all phrases of up to four words that occur ``least`` times or more.

    ``words`` are the :func:`word_counts`.  A record ends before the first rare word,
    which no frequent phrase can hold.  A part too large for a task's memory is counted
    in pieces, whose counts are added up.
    """
    frequent = words.where(F.col("n") >= least)
    known = key_filter(frequent.select("hash"))
    total = words.agg(F.sum("n")).first()[0] or 0
    # Fewer than _COMMON words, whatever the texts.
    common = np.sort(np.array([r["hash"] for r in words.where(F.col("n") * _COMMON > total).select("hash").collect()], np.int64).view(np.uint64))

    def rows(words: _Words) -> dict[str, pa.Array]:
        often = may_hold(known.value, words.hashes)
        link = np.append(words.follows & often[1:] & often[:-1], np.zeros(MOST_WORDS, bool))
        first = np.flatnonzero(link[:-1])
        going, count = np.ones(len(first), bool), np.ones(len(first), np.int64)
        for k in range(MOST_WORDS - 1):
            going &= link[first + k]
            count += going
        return _blocks(words, first, count, common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, cut in _whole_parts(batches, _HELD):
            if len(blocks):
                yield from _counted(blocks, cut, least)

    dealt = _per_slice(docs, _BLOCKS, rows).repartition("part").sortWithinPartitions("part")
    counted = dealt.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return (counted.select("lang", F.split(F.rtrim("phrase"), " ").alias("words"), "n")
            .unionByName(frequent.select("lang", F.array("word").alias("words"), "n")))


def collocations(docs: DataFrame, least: int = 30, covered: float = 0.8) -> DataFrame:
    """Phrases of two to four words of ``docs`` (``text``, ``lang``) with a score for how far their words belong together.

    Texts are cut at punctuation and line ends, and words at spaces and tabs; A-Z
    count as lower case.  Languages are counted apart, a null one as ``und``.
    Columns: ``lang``, ``phrase`` (words joined by spaces), ``a`` (its occurrences,
    at least ``least``), ``score``, and ``l`` and ``r``: the occurrences of the two
    parts at the cut with the lowest score (the first among equals).  The score is
    2,000,000 a / (l + r) without its fraction, so a million says that neither part
    occurs elsewhere.

    A phrase is left out if a longer one holds it that occurs ``covered`` times as
    often or more.  It is enough to look at phrases longer by one word, since those
    between two phrases occur at least as often as the longer one.
    """
    return _scored(phrase_counts(docs, stored(word_counts(docs), "word-counts"), least), covered)


def _scored(counts: DataFrame, covered: float) -> DataFrame:
    size = F.size("words")
    front = Window.partitionBy("lang", F.get("words", F.lit(0))).orderBy("words").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("lang", F.element_at("words", -1)).orderBy(F.reverse("words")).rowsBetween(Window.unboundedPreceding, 0)

    def parts(order) -> Column:
        """Counts of the parts with 1, 2 and 3 words that lead to a phrase in this order: the last ones read."""
        return F.array(*[F.last(F.when(size == k, F.col("n")), True).over(order) for k in range(1, MOST_WORDS)])

    both = stored(counts.withColumn("beginnings", parts(front)).withColumn("endings", parts(back)).where(size > 1), "phrases")
    shorter = [(F.slice("words", F.lit(1), size - 1), "beginnings"), (F.slice("words", F.lit(2), size - 1), "endings")]
    held = [both.where((size > 2) & (F.col("n") >= F.lit(str(covered)).cast("decimal(10,6)") * F.get(side, size - 2))).select("lang", part.alias("words"))
            for part, side in shorter]
    cuts = F.expr("""
        array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
          'score', cast(2000000 as decimal(7,0)) * cast(n as decimal(20,0)) div cast(beginnings[k - 1] + endings[size(words) - k - 1] as decimal(20,0)),
          'k', k, 'l', beginnings[k - 1], 'r', endings[size(words) - k - 1])))""")
    left = both.join(held[0].unionByName(held[1]).distinct(), ["lang", "words"], "left_anti").withColumn("cut", cuts)
    return left.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def best_collocations(docs: DataFrame, most: int = 2000, least: int = 30) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language, by ``rank``, and ``n``: how many words it has in all.

    Equal scores are ordered by occurrences, most first, then by the phrase.
    """
    words = stored(word_counts(docs), "word-counts")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = _scored(phrase_counts(docs, words, least), 0.8).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 phrases of each language of the documents."""
    return best_collocations(read_table(spark, folder, "documents"))
