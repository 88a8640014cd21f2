"""Phrases and their scores against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablecraft.llm import phrases
from tablecraft.llm.phrases import best_collocations, collocations, phrase_counts, word_counts


def _plain(docs: list[tuple], most: int, least: int) -> list[tuple]:
    f, n = {}, Counter()
    for lang, text in docs:
        own = f.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                own.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in f.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * own[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in dropped:
                cuts = [(2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((score, a, " ".join(p), own[p[:k]], own[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i + 1, p, a, left, right, n[lang], s) for i, (s, a, p, left, right) in enumerate(rows[:most])]
    return sorted(out)


def _docs() -> list[tuple]:
    # The texts below are made up for this test.
    dice = random.Random(2)
    words = ["New", "York", "städte", "of", "the", "a\x01b", "\x00", "Zürich", "x" * 300, "1-2"]

    def text() -> str:
        return "".join(dice.choice(words[:dice.randint(2, 10)]) + dice.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n"]) for _ in range(dice.randint(0, 90)))

    docs = [(dice.choice(["en", "de", None, "a b", "a\tb"]), text()) for _ in range(150)]
    return docs + [("en", "once upon a time " * 400), ("en", None), ("fr", ""), ("fr", "seul"), ("und", "no language known")]


def test_equals_plain_counting(spark):
    docs = _docs()
    table = spark.createDataFrame([(*d, 5) for d in docs], "lang string, text string, n int").repartition(7)
    for most, least in ((10**6, 4), (3, 30)):
        got = sorted(tuple(r) for r in best_collocations(table, most, least).collect())
        assert got == _plain(docs, most, least) and got


@pytest.mark.parametrize("common, held", [(8, 16 << 20), (8, 600), (1, 600)])
def test_common_beginnings_and_parts_beyond_memory(spark, monkeypatch, common, held):
    for name, value in (("_COMMON", common), ("_HELD", held)):
        monkeypatch.setattr(phrases, name, value)
    docs = _docs()
    table = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    assert sorted(tuple(r) for r in best_collocations(table, 10**6, 4).collect()) == _plain(docs, 10**6, 4)


def test_texts_are_cut_into_records_once(spark):
    # Dealing records by ranges would cut all texts a first time to find the ranges.
    table = spark.createDataFrame([("en", "time and again " * 20)], "lang string, text string")
    counts = phrase_counts(table, word_counts(table), 10)
    plan = counts._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "RepartitionByExpression" in plan and "rangepartitioning" not in plan


def test_words_that_are_names_of_languages(spark):
    # Made-up texts in which each language holds the other one's name as a word.
    docs = [("de", "es war " * 40), ("es", "de nada " * 30), ("de", "es")]
    table = spark.createDataFrame(docs, "lang string, text string").coalesce(1)
    assert sorted(tuple(r) for r in best_collocations(table, 10, 20).collect()) == _plain(docs, 10, 20)


def test_no_rows_and_no_frequent_phrase(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two three")], "lang string, text string")).count() == 0
