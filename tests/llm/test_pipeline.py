"""The corpus stages one after the other, each judged on what it was given."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001, odd, workdir):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        sizes = [docs.count()]
        for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, folder)
            if stage is not corpus_pipeline.mix_sources:
                assert out.dtypes == docs.dtypes, name
            path = f"{workdir}/{folder.rsplit('/')[-1]}-{n}"
            out.write.parquet(path)
            docs = spark.read.parquet(path)
            sizes.append(docs.count())
        assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[4] > 0.75 * sizes[0]
        assert docs.where("position is null or taken = 0").count() == 0
        assert docs.select(F.countDistinct("source")).first()[0] == 20


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_grouping_near_duplicates_sends_no_table_whole_to_all_tasks(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    plan = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
