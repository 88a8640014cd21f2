"""Text corpora: word frequencies and line-oriented reading.

Words are pulled from each text with one ``regexp_extract_all`` pass and
counted with a grouped aggregate that combines counts per partition before
the shuffle; the top ``k`` is a distributed take-ordered, so neither the
corpus nor the word table passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column
from tablecraft.functions.text import leading_word
from tablecraft.sources.files import read_text_lines
from tablecraft.tables import read_table


# A word starts the text or follows a single space and is a run of a-z and
# apostrophes; tokens split at single spaces keep exactly these leading runs.
LEADING_WORDS = r"(?:^| )([a-z']+)"


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Count words: split at single spaces, lower-case, keep each token's leading ``[a-z']`` run.

    One pass of ``regexp_extract_all`` over each lower-cased text yields the
    leading run of every space-separated token (a token whose first
    character is not a-z or an apostrophe yields nothing), so no array of all
    tokens is built and no per-token expression runs.
    """
    words = texts.where(as_column(text_col).isNotNull()).select(
        F.explode(F.regexp_extract_all(F.lower(as_column(text_col)), F.lit(LEADING_WORDS), 1)).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_by_token(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The same counts computed token by token (split, explode, leading run); the direct, slower form."""
    tokens = texts.where(as_column(text_col).isNotNull()).select(
        F.explode(F.split(as_column(text_col), " ")).alias("token")
    )
    words = tokens.select(leading_word("token").alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(texts: DataFrame, k: int = 10, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word."""
    return word_counts(texts, text_col).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text files of a folder as one row per line (``value``)."""
    return read_text_lines(spark, folder)


def word_frequency(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent words of the document texts."""
    return top_words(read_table(spark, base, "documents"))


WORD_FREQUENCY_SQL = """
SELECT word, COUNT(*) AS count FROM (
  SELECT regexp_extract(lower(tok), '^[a-z'']+', 0) AS word
  FROM (SELECT unnest(string_split(text, ' ')) AS tok FROM documents WHERE text IS NOT NULL))
WHERE word <> '' GROUP BY word ORDER BY count DESC, word ASC LIMIT 10
"""
