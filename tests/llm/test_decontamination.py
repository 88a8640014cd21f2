"""Benchmark passages in documents against a plain edit distance, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tablecraft.llm import decontamination as decon

LETTERS = "abcdefghij klmno prst "


def made_up(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(LETTERS) for _ in range(n)).strip()


def fewest_edits(passage: str, text: str) -> int:
    """Edit distance of the passage to the closest stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


def edited(rng: random.Random, text: str, n: int) -> str:
    chars = list(text)
    for at in rng.sample(range(len(chars)), n):
        chars[at] = rng.choice(["", "Z", chars[at] + "Z"])
    return "".join(chars)


def test_copies_within_the_edit_budget(spark):
    rng = random.Random(5)
    items = [made_up(rng, n) for n in (45, 60, 90, 150, 199)]
    texts = []
    for item in items:
        for edits in range(0, 24, 3):
            texts.append(f"{made_up(rng, 70)} {edited(rng, item, edits)} {made_up(rng, 90)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decon.benchmark_passages(docs, benchmark).collect()}
    how = decon.Matching()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            plain = " ".join(item.split())
            edits = fewest_edits(plain, " ".join(text.lower().split()))
            assert ((d, i) in got) == (edits <= int(len(plain) * how.edits)), (d, i, edits)
            if (d, i) in got:
                assert got[d, i].edits == edits
                from_there = " ".join(text.lower()[max(0, got[d, i].start - edits):][:60].split())
                assert fewest_edits(plain[:20], from_there) <= edits


def test_excerpts_and_short_items(spark):
    rng = random.Random(8)
    items = [made_up(rng, 360), made_up(rng, 180), "Who wrote it?", "art"]
    around = made_up(rng, 80).replace("art", "")
    cut = [items[0][50:250], items[0][155:210], items[1][60:115], items[0][100:140], "so: who  wrote it?", "start", "(Art)"]
    docs = spark.createDataFrame([(i, f"{around}. {c} .{around}") for i, c in enumerate(cut)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decon.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 0), (2, 1), (4, 2), (6, 3)}
    for r in got:
        text = f"{around}. {cut[r.doc_id]} .{around}"[r.start:r.start + r.length]
        assert r.edits == 0 and " ".join(text.lower().split()) in " ".join(items[r.item_id].lower().split())


def test_odd_rows(spark):
    rng = random.Random(6)
    long, short = made_up(rng, 900), "too short to tell"
    benchmark = spark.createDataFrame([(1, long), (1, long), (2, short), (3, None), (None, made_up(rng, 80))],
                                      "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, short, "x"), (4, long[300:600].upper().replace(" ", " \n "), "x"),
         (4, long, "x"), (4, long, "x"), (None, "a " * 100_000 + long[:250], "x"), (5, long[100:250], "x")],
        "doc_id long, text string, item_id string")
    got = decon.benchmark_passages(docs, benchmark)
    assert sorted(str(r.doc_id) for r in got.select("doc_id", "item_id").distinct().collect()) == ["3", "4", "5", "None"]
    assert got.count() == 11  # five documents hold the item that is there twice, and one the short item
    kept = decon.without_benchmark_passages(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns
    none = benchmark.limit(0)
    assert decon.benchmark_passages(docs, none).count() == 0
    assert decon.without_benchmark_passages(docs, none).count() == docs.count()
    assert decon.benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_blocks_of_the_benchmark_give_the_same(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    blocks = list(decon.passage_indexes(benchmark, block_chars=3000))
    assert len(blocks) > 2 and sum(len(ids) for ids, _ in blocks) == benchmark.count()
    texts = {r.doc_id: " ".join((r.text or "").lower().split()) for r in docs.collect()}
    items = {r.item_id: " ".join(r.text.lower().split()) for r in benchmark.collect()}
    found = {(r.doc_id, r.item_id) for r in decon.documents_with_benchmark_passages(spark, sf001).collect()}
    assert {(d, i) for d, t in texts.items() for i, x in items.items() if x in t} <= found
    assert len(found) < 0.1 * len(texts)


def test_a_stretch_that_an_item_repeats_is_held_once():
    grams = np.array([7, 7, 7, 9, 7], np.uint64)
    lookup = decon.Lookup(grams, np.array([0, 0, 1, 1, 0]))
    at, item = lookup(np.array([7, 8, 9], np.uint64))
    assert list(zip(at.tolist(), item.tolist())) == [(0, 0), (0, 1), (2, 1)]


def test_long_repetitions_are_searched_in_bounded_pieces(spark, monkeypatch):
    rng = random.Random(9)
    lines = [f"{made_up(rng, 30)} {'_' * 120} {made_up(rng, 30)}" for _ in range(20)]
    texts = ["_" * 300_000, "=-" * 100_000 + lines[3], lines[4][:90] + "_" * 200_000 + lines[4][90:], made_up(rng, 50) + "=-" * 40]
    benchmark = spark.createDataFrame([*enumerate(lines), (20, "=-" * 60)], "item_id long, text string")
    (_, index), = decon.passage_indexes(benchmark)
    found = {(row, item): (start, length) for row, item, start, length, _ in index.find(pa.array(texts))}
    assert {item for row, item in found if row == 0} == set(range(20))  # each holds 120 of these characters
    assert found[1, 3] == (200_000, len(lines[3])) and (1, 20) in found and (2, 4) in found and (3, 20) in found
    monkeypatch.setattr(decon, "_SHARED_AT_ONCE", 50)
    assert {(row, item): (start, length) for row, item, start, length, _ in index.find(pa.array(texts))} == found


def test_cut_repetitions_keep_every_stretch():
    text = "ab" + "xyz" * 50 + "c" * 90 + "ab" * 40
    codes = np.array([ord(c) for c in text * 2], np.uint32)
    begins = np.array([0, len(text), 2 * len(text)])
    stays = decon._without_repetitions(codes, begins, 12)
    assert len(stays) < len(codes) / 2
    for first, last in zip(begins, begins[1:]):
        short = "".join(chr(codes[i]) for i in stays[(stays >= first) & (stays < last)])
        assert {text[i:i + 12] for i in range(len(text) - 11)} == {short[i:i + 12] for i in range(len(short) - 11)}
