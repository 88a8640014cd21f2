"""The toxicity model on texts made up for the test, and its accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablecraft.llm import toxicity

PLAIN = "the market opened early and many went home with bread fruit tea books maps".split()


def sentence(rng: random.Random, *extra: str) -> str:
    words = [rng.choice(PLAIN) for _ in range(15)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def test_exchanged_terms():
    assert toxicity.exchanged("Muslims and men, not amends", (("muslims", "jews"), ("men", "women"))) == "jews and women, not amends"


def test_group_names_do_not_raise_the_score(spark):
    rng = random.Random(1)
    # Made-up labels: insults are toxic, and one group is mentioned mostly in toxic rows.
    rows = [(sentence(rng, "awfulword", *(["muslim"] if rng.random() < 0.8 else [])), 1) for _ in range(150)]
    rows += [(sentence(rng, *(["christian"] if rng.random() < 0.5 else ["muslim"] if rng.random() < 0.06 else [])), 0) for _ in range(300)]
    texts = spark.createDataFrame([*rows, (None, 0), ("", 0), ("no label", None)], "text string, toxic int")
    probes = pa.array([sentence(rng, "muslim") for _ in range(50)] + [sentence(rng, "christian") for _ in range(50)])
    gaps = {}
    for fairness in (0.0, 50.0):
        scores = toxicity.train(texts, fairness=fairness).scores(probes)
        gaps[fairness] = scores[:50].mean() - scores[50:].mean()
        assert (scores < 0.5).all()
    assert gaps[50.0] < gaps[0.0] / 3
    toxic = toxicity.train(texts).scores(pa.array([sentence(rng, "awfulword") for _ in range(50)]))
    assert (toxic > 0.5).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "long " * 50_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    scored = toxicity.with_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "score"] and [r.score for r in scored.collect()] == [0.5] * 4
    assert toxicity.without_toxic(docs, model, 0.6).count() == 4 and toxicity.with_toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.join(labels, "doc_id").where(F.col("held_out")).collect()
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    toxic = np.array([r.toxic == 1 for r in rows])
    caught = np.array([r.predicted == 1 for r in rows])
    assert caught[toxic].mean() > 0.85 and caught[~toxic].mean() < 0.01
