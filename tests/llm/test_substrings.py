"""Repeated passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from tablecraft.llm import substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                gone |= set(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def made_up(rng: random.Random, n: int, of: int = 500) -> str:
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


@pytest.mark.parametrize("window", [9, 35])
def test_every_repeated_window_goes(spark, window):
    rng = random.Random(window)
    passages = [made_up(rng, n) for n in (window - 1, window, window + 1, 3 * window, 200)]
    texts = [None, "", "short", "to " * 100, "to " * 300 + "end", "a b c " * 40, "é ü " * 50]
    texts += [f"{made_up(rng, rng.randrange(60))}\n\t{rng.choice(passages)}  {made_up(rng, rng.randrange(60))}" for _ in range(60)]
    texts += [passages[3] + " x " + passages[3], *[passages[4] + " same"] * 20, made_up(rng, 500, 2)]
    docs = spark.createDataFrame([(rng.choice([i, 7, None]), t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = substrings.without_repeated_passages(docs.repartition(5), window).collect()
    digests = [(r.n_words, r.n_removed, hashlib.sha256(" ".join(WORD.findall(r.text or "")).encode()).hexdigest()) for r in got]
    assert sorted(digests) == sorted(by_hand(texts, window))
    assert sum(r.text is None for r in got) == 1
    assert {r.text for r in got if not r.n_removed} <= set(texts)


def test_no_documents(spark):
    assert substrings.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_of_a_folder(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        wanted = [(r.doc_id, *w) for r, w in zip(docs, by_hand([r.text for r in docs], 35))]
        got = substrings.documents_without_repeats(spark, folder).collect()
        assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in got)
