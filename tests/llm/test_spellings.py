"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablecraft.llm.spellings import letter_runs, near_words, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _made_up_words() -> list[str]:
    dice = random.Random(11)
    words = {"".join(dice.choice("abé") for _ in range(dice.randint(1, 9))) for _ in range(250)}
    return sorted(words | {"common" + "".join(dice.choice("xyzü") for _ in range(4)) for _ in range(120)})


@pytest.mark.parametrize("most_pairs", [10**6, 40, 0])
def test_near_words_equal_a_comparison_of_all_pairs(spark, most_pairs):
    words = _made_up_words()
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words + words[:9] + [None]], "word string"), most_pairs).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if _one_edit(a, b))


def test_forms_and_roots(spark):
    # The words below are made up for this test.
    seen = Counter({"wonderful": 1000, "wonderfull": 90, "wondrfull": 2, "wonderfuls": 90, "ärmlich": 30, "armlich": 3, "armlicht": 30, "unrelated": 5,
                    "short": 50, "shor": 2, "single-once": 1})
    rows = [(w,) for w, n in seen.items() for _ in range(n)] + [(None,)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "wonderful": (None, "wonderful", 1000, 2, None), "wonderfull": ("wonderful", "wonderful", 90, 3, 1000),
        "wonderfuls": ("wonderful", "wonderful", 90, 2, 1000), "wondrfull": ("wonderfull", "wonderful", 2, 1, 90),
        "ärmlich": (None, "ärmlich", 30, 1, None), "armlich": ("armlicht", "armlicht", 3, 2, 30), "armlicht": (None, "armlicht", 30, 1, None),
        "unrelated": (None, "unrelated", 5, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "ÀB-cd 3e\nÉ", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, Text string, WORD string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Àb"), (1, "cd"), (1, "e"), (1, "É")]
