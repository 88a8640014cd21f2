"""Later copies of repeated stretches against a plain comparison of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablecraft.llm import previous_factors
from tablecraft.llm.previous_factors import stands_earlier, without_later_copies


def _plain(texts: dict[int, str], window: int) -> dict[int, tuple]:
    """Kept bytes, size, removed bytes and runs of each text."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - window + 1):
            part = data[k:k + window]
            if part in seen:
                gone[k:k + window] = [True] * window
            seen.add(part)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return out


def _texts() -> dict[int, str]:
    # The texts below are made up for this test.
    dice = random.Random(3)

    def prose(n: int) -> str:
        return " ".join("".join(dice.choice("abcdeé") for _ in range(dice.randint(1, 8))) for _ in range(n))

    shared, long = prose(40), prose(400)
    texts = {k: prose(30) + shared[k:] + prose(20) for k in range(12)}
    texts |= {20: long, 21: long, 22: long[:700] + "X" + long[700:], 23: "x" * 450, 24: "_" * 99, 25: "_" * 100, 26: "_" * 101,
              27: "ab" * 300, 28: None, 29: "", 30: shared, 31: prose(30) * 3, 32: long[5:-5]}
    return texts


def test_equals_a_comparison_of_all_windows(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(5)
    for most_blocks in (5000, 1):  # with 1, every anchor counts as crowded
        monkeypatch.setattr(previous_factors, "_MOST_BLOCKS", most_blocks)
        got = {r.doc_id: (bytes(r.kept or b""), r.n_bytes, r.n_removed, r.n_spans) for r in without_later_copies(docs).collect()}
        assert got == _plain(texts, 100)


def test_longest_previous_factors_reach_the_window():
    dice = np.random.default_rng(5)
    data = dice.integers(97, 99, 3000).astype(np.uint8)
    text = data.tobytes()
    places = np.arange(len(data) - 12 + 1)
    assert stands_earlier(data, places, 12).tolist() == [text.find(text[k:k + 12]) < k for k in places]


def test_odd_rows_and_clashing_columns(spark):
    # The texts below are made up for this test.
    text = "".join(chr(97 + k * k % 26) + str(k) for k in range(60))
    rows = [(None, text, "a"), (7, text, "b"), (7, text, "c"), (None, None, "d"), (9, text[:50], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_BYTES string")
    got = without_later_copies(docs)
    assert got.columns == ["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"]
    found = sorted((r.doc_id or 0, r.n_removed, r.kept is None) for r in got.collect())
    assert found == [(0, 0, True), (0, len(text), False), (7, 0, False), (7, 0, False), (9, 0, False)]
    assert without_later_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        without_later_copies(docs, 10)
