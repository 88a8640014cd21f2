"""The suffix tree model against a plain version of the same counts, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecraft.llm import suffix_model

HOW = suffix_model.Smoothing(2.0, 1.0)
END = None


def tokens(text: str | None) -> list:
    return [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), END]


def stretches(text: str | None):
    """Each token with the one and the two tokens before it; an end stands before the first word."""
    words = [END, *tokens(text)]
    for i in range(1, len(words)):
        yield words[i], (words[i - 1],), tuple(words[i - 2:i]) if i > 1 else None


class PlainModel:
    """The same model with dictionaries."""

    def __init__(self, texts: list):
        self.n = Counter()
        for text in texts:
            for word, one, two in stretches(text):
                self.n.update([(word,), (*one, word)] + ([(*two, word)] if two else []))
        words = [n for key, n in self.n.items() if len(key) == 1]
        self.kinds, self.tokens = len(words), sum(words)
        gain = defaultdict(float)
        for text in texts:
            for word, one, two in stretches(text):
                alone, after_one, after_two = self.chances(word, one, two, 1)
                gain[one] += round(10_000 * math.log(after_one(alone) / alone))
                if two:
                    gain[two] += round(10_000 * math.log(after_two(after_one(alone)) / after_one(alone)))
        self.kept = {c for c, saved in gain.items() if saved > 0 and self.n[c] > 1}

    def chances(self, word, one, two, own=0):
        def refined(context, weight):
            seen, times = (max(self.n[key] - own, 0) for key in ((*context, word), context))
            return lambda shorter: (seen + weight * shorter) / (times + weight)

        alone = (max(self.n[(word,)] - own, 0) + 0.1) / (self.tokens + 0.1 * (self.kinds + 1))
        return alone, refined(one, HOW.one_word), refined(two, HOW.two_words) if two else None

    def score(self, text) -> tuple[float, float]:
        base = score = 0.0
        for word, one, two in stretches(text):
            alone, after_one, after_two = self.chances(word, one, two)
            chance = after_one(alone) if one in self.kept else alone
            chance = after_two(chance) if two in self.kept else chance
            base, score = base + math.log10(alone), score + math.log10(chance)
        return base, score


def made_up(n: int) -> list:
    rng = random.Random(3)
    lines = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(12)]
    return [" ".join(rng.choice(lines) for _ in range(rng.randrange(4))) for _ in range(n)] + [None, "", " \t", "A a\x0bA É é", "new words", "b " * 3000]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 700])
def test_scores_equal_a_plain_model(spark, chunk_bytes):
    texts = made_up(150)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, score string")
    got = suffix_model.score_texts(docs, F.col("id") % 3 != 0, HOW, chunk_bytes)
    assert got.columns == ["id", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    plain = PlainModel([t for i, t in enumerate(texts) if i % 3])
    assert {len(c) for c in plain.kept} == {1, 2}
    rows = sorted(got.collect())
    for r, text in zip(rows, texts, strict=True):
        base, score = plain.score(text)
        assert r[1:5] == (text, len(tokens(text)), sum(plain.n[(w,)] > 0 for w in tokens(text)), plain.tokens)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_chances_of_next_words_sum_to_one():
    plain = PlainModel([t for t in made_up(60) if t])
    words = [key[0] for key in plain.n if len(key) == 1]
    for two in [c for c in plain.kept if len(c) == 2]:
        total = 0.1 / (plain.tokens + 0.1 * (plain.kinds + 1))  # the chance of an unseen word, before the context takes its share
        seen = sum(refine2(refine1(alone)) for alone, refine1, refine2 in (plain.chances(w, two[1:], two) for w in words))
        assert seen < 1 <= seen + total + 1e-9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    rows = sorted(suffix_model.score_texts(docs, F.lit(None).cast("boolean")).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert suffix_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_packed_numbers():
    for numbers in ([], [0, 0], [5, -3, 1 << 40, -(1 << 40)]):
        numbers = np.array(numbers, np.int64)
        packed = suffix_model._packed(suffix_model._folded(numbers))
        assert suffix_model._unfolded(suffix_model._unpacked(packed, len(numbers))).tolist() == numbers.tolist()


def test_base_scores_of_a_folder(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    rows = [(r.doc_id, r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 10 == 0, tokens(r.text)) for r in docs]
    counts = Counter(w for _, held, words in rows if not held for w in words)
    total = sum(counts.values())
    wanted = [(i, held, len(words), sum(counts[w] > 0 for w in words), total,
               sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)) for i, held, words in rows]
    got = suffix_model.document_scores(spark, odd).collect()
    def key(r):
        return str(r[0]), r[2], r[3], r[5]

    for a, b in zip(sorted(wanted, key=key), sorted(map(tuple, got), key=key), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])


def test_held_out_texts_score_above_the_word_counts(spark, sf001):
    held = suffix_model.document_scores(spark, sf001).where("held_out")
    better, total = held.agg(F.avg((F.col("score") > F.col("base_score")).cast("int")), F.sum("score") / F.sum("base_score")).first()
    assert better > 0.7 and total < 0.95


def test_totals_answer_with_counts_and_one_bit():
    starts, chunks = suffix_model._starts(1, 40), [pa.scalar(4), pa.scalar(9)]
    keys = [np.array(k, np.uint64) for k in ([2, 5, 8], [5, 7, 8])]
    counts = pa.concat_tables([suffix_model._blocks(c, starts, k, np.array(n)) for c, k, n in zip(chunks, keys, ([3, 1, 0], [6, 2, 4]))])
    gains = pa.concat_tables([suffix_model._blocks(c, np.array([0, 3], np.uint64), np.array(at, np.uint64), np.array(n))
                              for c, at, n in ((chunks[1], [0, 2], [50, -9]), (chunks[0], [1, 2], [-20, 5]))])
    totals = suffix_model._totals(counts, gains)
    got = [suffix_model._received(totals.slice(k, 1)) for k in range(2)]
    assert [(n.tolist(), gaining.tolist(), *rest) for n, gaining, *rest in got] == [
        ([3, 7, 4], [False, True, False], 2, 7), ([7, 2, 4], [True, False, False], 2, 7)]
