"""Documents on their way to a training mix: five stages, each written before the next one reads it.

``STAGES`` names the stages and their functions of ``(spark, docs, folder)``; ``folder``
holds the Parquet tables ``labels`` and ``benchmark`` besides ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import decontamination, mixing, simhash, substrings, toxicity
from tablecraft.tables import fresh_folder, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = toxicity.train(toxicity.labelled_sample(docs, read_table(spark, folder, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in four bits or fewer."""
    return simhash.first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 35 words or more that stand elsewhere too."""
    cut = substrings.without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, one row for each time a document is due.

    ``taken`` counts the words that the mix takes of a document over all its rows.
    """
    sized = docs.withColumn("n_words", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, mixing.dealt_schedules(docs), "n_words")
    return mixing.training_order(mixed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each one keeps stays in the shared work folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        kept = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
