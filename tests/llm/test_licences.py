"""Licence notices against a word-by-word search."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tablecraft.llm import licences

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text: str | None, notices) -> tuple:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for n in notices:
        phrase = n.phrase.split()
        places += [(n.label, i) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
    return len(words), sorted(places)


TEXTS = [
    None, "", "...", "mit license", "Under the MIT-License. UNDER THE mit license; under the mit license",
    "Ünder the mit license", "cc by nc cc by nc", "cc by\nNC 4.0 and Apache License, Version 2.0", "apache license version 20",
    "x" * 200_000 + " under the mit license", "nc by cc by nc", "the mit license under", "gnu general public license version 3",
    "word " * 50_000 + "cc-by-nc",
]


def test_every_place_is_found(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(1, TEXTS[4], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    notices = licences.PLAIN_NOTICES + licences.OTHER_NOTICES
    for lookups in (1, 2, 3):
        got = licences.scan_licences(docs, notices, lookups=lookups).collect()
        found = sorted((r.doc_id, r.n_words, sorted((n.label, n.start) for n in r.notices)) for r in got)
        assert found == sorted((i, *by_hand(t, notices)) for i, t, _ in rows)
        assert all(0 < n.share <= 1 for r in got for n in r.notices)


def test_documents_of_a_folder(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        got = licences.document_licences(spark, folder).collect()
        expected = []
        for r in texts:
            n, places = by_hand(r.text, licences.PLAIN_NOTICES)
            starts = [i for _, i in places] or [None]
            expected.append((r.doc_id, n, len(places), min(starts), max(starts), ",".join(sorted({k for k, _ in places}))))
        assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in got)
        assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} for r in got)


def test_nothing_is_shuffled_but_counts(spark, sf001):
    plan = licences.document_licences(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licences.scan_licences(empty).agg(F.count(F.lit(1))).first()[0] == 0
