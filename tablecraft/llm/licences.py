"""Finding licence notices in texts by their rarest words.

A notice can stand only where its rarest words stand at the right distance from
each other.  So each document looks up just those few words in an index of the
notices, turns every hit into the place where the notice would begin, keeps the
places on which the words agree, and there compares the mandatory phrase.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column
from tablecraft.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Everything that separates words: ASCII other than digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence's usual notice, and the phrase in it without which it is not that licence."""

    label: str
    text: str
    phrase: str

    def __post_init__(self):
        if f" {self.phrase} " not in f" {self.text} ":
            raise ValueError(f"the phrase of {self.label} does not stand in its notice")

    @property
    def phrase_at(self) -> int:
        return len(f" {self.text} ".split(f" {self.phrase} ")[0].split())


#: Notices whose phrase alone settles the licence.
PLAIN_NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
OTHER_NOTICES = (
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def licence_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII, A-Z in lower case; none in a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _GAP), "")


def word_rarity(docs: DataFrame, vocabulary: Sequence[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency over all of ``docs``, for a vocabulary given by the caller."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    present = docs.select(F.array_append(F.array_intersect(licence_words(as_column(text)), known), F.lit("")).alias("w"))
    counts = {r["w"]: r["n"] for r in
              present.select(F.explode("w").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = counts.pop("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def _begins(hits: Column, word: str, at: int) -> Column:
    """Where a phrase would begin for each hit of ``word``, its word number ``at``."""
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - at)


def _places(words: Column, hits: Column, phrase: list[str], rarity: dict[str, float], lookups: int) -> Column:
    """Where ``phrase`` begins: places on which its rarest words agree, checked in full."""
    rarest = sorted(set(phrase), key=lambda w: (-rarity[w], w))[:lookups]
    agreed = reduce(F.array_intersect, [_begins(hits, w, phrase.index(w)) for w in rarest])
    whole = F.array(*[F.lit(w) for w in phrase])
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == whole))


def _share(words: Column, start: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """How much of a notice stands around its phrase at ``start``, words weighted by rarity."""
    expected = notice.text.split()
    found = [F.when(F.get(words, start + (k - notice.phrase_at)) == w, rarity[w]).otherwise(0.0)
             for k, w in enumerate(expected)]
    return F.least(sum(found[1:], found[0]) / F.lit(sum(rarity[w] for w in expected)), F.lit(1.0))


def _described(words: Column, places: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    return F.transform(places, lambda s: F.struct(
        F.lit(notice.label).alias("label"), s.alias("start"), _share(words, s, notice, rarity).alias("share")))


def scan_licences(docs: DataFrame, notices: Sequence[Notice] = PLAIN_NOTICES + OTHER_NOTICES,
                  text: str = "text", lookups: int = 2) -> DataFrame:
    """Add ``n_words`` and ``notices`` to ``docs`` (replacing columns of these names).

    ``notices`` is an array of ``label``, ``start`` (the word at which the
    mandatory phrase begins, from 0) and ``share`` (how much of the notice stands
    around it, words weighted by rarity, above 0 and up to 1), by label and start.
    Every place of every phrase is listed.  A null or empty text has no words and
    no notices.  ``lookups`` words of each phrase are looked up; fewer cost less
    to intersect and more to compare, and never change the result.

    Rows stay where they are: nothing is shuffled but the word counts of the
    notices' own vocabulary.
    """
    phrases = {n: n.phrase.split() for n in notices}
    rarity = word_rarity(docs, sorted({w for n in notices for w in n.text.split()}), text)
    indexed = sorted({w for p in phrases.values() for w in sorted(set(p), key=lambda w: (-rarity[w], w))[:lookups]})
    words, hits = F.col("words"), F.col("hits")

    lookup = F.array(*[F.lit(w) for w in indexed])
    numbered = F.transform(words, lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
    none = F.array().cast("array<struct<word:string,at:int>>")
    packed = docs.select(F.struct(*[as_column(c) for c in docs.columns]).alias("row"),
                         licence_words(as_column(text)).alias("words"))
    looked_up = packed.withColumn("hits", F.when(F.arrays_overlap(words, lookup), F.array_compact(numbered)).otherwise(none))
    found = F.concat(*[_described(words, _places(words, hits, p, rarity, lookups), n, rarity) for n, p in phrases.items()])
    no_notices = F.array().cast("array<struct<label:string,start:int,share:double>>")
    added = {"n_words": F.size(words).cast("long"),
             "notices": F.when(F.size(hits) > 0, F.array_sort(found)).otherwise(no_notices)}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return looked_up.select(*kept, *[v.alias(k) for k, v in added.items()])


def _labels(notices: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, with the places of the phrases that settle one alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    plain = F.filter("notices", lambda n: n["label"].isin([n.label for n in PLAIN_NOTICES]))
    starts = F.transform("plain", lambda n: n["start"].cast("long"))
    return scan_licences(docs).select("doc_id", "n_words", "notices", plain.alias("plain")).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("plain")).alias("base_labels"), _labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))
