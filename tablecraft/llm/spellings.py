"""Grouping spelling variants: each word finds the frequent word that it may be a misspelling of.

One word of a pair contributes its two halves as chunks, the other all stretches of
its text that such a half can have become, each with its position.  One edit leaves one of
the two chunks whole and moves it by at most one position, so words that share no
chunk need no comparison.  Chunks are half a word long, which keeps them rare; a
chunk that very many words share is joined to a chunk of what is left of them.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column
from tablecraft.llm._stored import stored

#: Of a chunk that has over so many pairs to compare, the words are cut again.
_MOST_PAIRS = 2_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each run of letters in ``text`` (Latin, with accents), as ``word``; only A-Z turn to lower case.

    The word takes the place of ``text`` and of any column ``word``.  Null texts have no words.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    others = [as_column(c) for c in docs.columns if c.lower() not in ("text", "word")]
    return docs.select(*others, F.explode(F.split(lower, "[^A-Za-zÀ-ÿ]+")).alias("word")).where("word != ''")


# Each part has a key of the chunk, its position and the length of the word it belongs to, and the place ``p`` and length
# of what it takes out.  A word of ``size`` has two chunks.  The stretches are those that equal a chunk of a word of ``s``
# characters: ``size``, one more or one less.  How far such a chunk has moved, by one position at most, follows from the two lengths.
_CHUNKS = """
  transform(array(struct(0 as p, size div 2 as long), struct(size div 2 as p, size - size div 2 as long)), c -> struct(
    xxhash64(path, size, c.p, substr(rest, int(c.p + 1), int(c.long))) as key, int(c.p) as p, int(c.long) as long))
"""
_GRAMS = """
  flatten(transform(filter(array(size - 1, size, size + 1), s -> s >= 2), s -> transform(
    filter(array(struct(0 as at, 0 as p, s div 2 as long), struct(s div 2 as at, s div 2 + size - s as p, s - s div 2 as long)), c -> c.p >= 0 and c.p + c.long <= size),
    c -> struct(xxhash64(path, s, c.at, substr(rest, int(c.p + 1), int(c.long))) as key, int(c.p) as p, int(c.long) as long))))
"""
_LEFT_OVER = "concat(substr(rest, 1, part.p), substr(rest, part.p + part.long + 1)) as rest"


def _spread(words: DataFrame, label: str) -> DataFrame:
    """``words`` stored in many files: each word grows into many rows, so few bytes are much work."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(words.repartition(tasks, F.xxhash64("word")), label)


def _cut(words: DataFrame, parts: str) -> DataFrame:
    sized = words.withColumn("size", F.length("rest").cast("long"))
    return sized.select("word", "rest", F.explode(F.expr(parts)).alias("part")).selectExpr("word", "part.key", _LEFT_OVER)


def near_words(words: DataFrame, most_pairs: int = _MOST_PAIRS) -> DataFrame:
    """Pairs ``word``, ``other`` of the ``words`` (one column) that differ by one inserted, deleted or replaced character.

    Each pair is returned in both orders, once.  Where over ``most_pairs`` pairs
    share a chunk, the edit must be in what it leaves of them, so these rests are cut
    in half in turn.  A common beginning or ending thus never leads to all pairs of
    a large group.  Words that share all but a character are compared at once.
    """
    once = words.toDF("word").where("word is not null").distinct()
    start = _spread(once.select("word", F.lit(0).cast("long").alias("path"), F.col("word").alias("rest")), "words")
    left, right, found = start, start, []
    while True:
        chunks, grams = _cut(left.where("length(rest) > 1"), _CHUNKS), _cut(right, _GRAMS)
        pairs = chunks.groupBy("key").count().join(grams.groupBy("key").agg(F.count(F.lit(1)).alias("others")), "key")
        crowded = stored(pairs.where(F.col("count") * F.col("others") > most_pairs).select("key"), "crowded")
        last = left.where("length(rest) <= 1").select("word", F.col("path").alias("key"))
        ends = right.where("length(rest) <= 2").select(F.col("word").alias("other"), F.col("path").alias("key"))
        done = crowded.isEmpty()
        few = chunks if done else chunks.join(crowded, "key", "left_anti")
        found += [few.select("word", "key").join(grams.select(F.col("word").alias("other"), "key"), "key"), last.join(ends, "key")]
        if done:
            break
        left, right = (_spread(side.join(crowded, "key", "left_semi").withColumnRenamed("key", "path"), "rests") for side in (chunks, grams))
    return reduce(DataFrame.unionByName, found).where(F.levenshtein("word", "other", 1) == 1).select("word", "other").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of ``forms`` (``word``, ``form``) lead in the end; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_seen: int = 2, ratio: int = 10) -> DataFrame:
    """What each word of ``words`` may be a misspelling of.

    ``words`` has a row with ``word`` for each occurrence, in any order; nulls don't
    count.  One row is returned for each word of ``least_length`` characters seen
    ``least_seen`` times:

    * ``n``: its occurrences, and ``n_near``: how many words differ from it by one edit;
    * ``form``: the most frequent of those, the first by code points among equals, if
      it occurs at least ``ratio`` (over 1) times as often; ``form_n``: how often;
    * ``root``: where the forms of forms lead in the end, the word itself without a form.
    """
    if ratio <= 1:
        raise ValueError("a form occurs more often than its variants, so the ratio is over 1")
    long = words.select("word").where(F.length("word") >= least_length)
    counted = stored(long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_seen), "counted-words")
    others = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(counted.select("word")).join(others, "other").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    often = -F.col("best.minus_n") >= F.col("n") * ratio
    judged = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, F.col("best.other")).alias("form"), F.when(often, -F.col("best.minus_n")).alias("form_n")), "judged-words")
    roots = _roots(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
