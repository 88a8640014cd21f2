"""Token counts against the tokenizer libraries, and what the cache saves."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from tablecraft.llm import token_counts

HOME = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a b", "a  b \n c\t d ", " lead", "trail ", "x" * 30_000, "don't  we'll 12 34,5", "<|endoftext|> a <|endoftext|>",
         "é ñ ü   z", "tab\t\ttab \x1c y", "word " * 20_000, "a b", "日本 語 ok", "\u0085 n ​ q"]


def by_library(name: str, texts: list) -> list[int]:
    texts = [t or "" for t in texts]
    if name.endswith(".model"):
        return [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=f"{HOME}/{name}").encode(texts)]
    model = tokenizers.Tokenizer.from_file(f"{HOME}/{name}")
    return [len(model.encode(t, add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, workdir, name):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    got = token_counts.with_token_counts(docs, f"{HOME}/{name}", f"{workdir}/cache")
    assert got.columns == docs.columns
    assert [r.n_tokens for r in got.orderBy("doc_id").collect()] == by_library(name, TEXTS)


def test_random_texts_in_pieces():
    with open(f"{HOME}/byte_bpe_50k.json", "rb") as file:
        counter = token_counts.TokenCounter("byte_bpe_50k.json", file.read())
    assert counter.by_piece
    rng = random.Random(2)
    texts = ["".join(rng.choice(" \n\t'aés1,.") for _ in range(rng.randrange(60))) for _ in range(3000)]
    assert counter.count(texts) == by_library("byte_bpe_50k.json", texts)


def test_only_new_texts_are_encoded(spark, workdir):
    cache, name = f"{workdir}/cache", f"{HOME}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    stored = []
    for part in (docs.limit(0), docs.where("doc_id < 6"), docs, docs, docs.union(docs)):
        assert token_counts.with_token_counts(part, name, cache).count() == part.count()
        stored.append(spark.read.parquet(cache).count())
    distinct = len({t or "" for t in TEXTS})
    assert stored == [0, 5, distinct, distinct, distinct]
    token_counts.with_token_counts(docs, f"{HOME}/word_bpe_49k.json", cache)
    assert spark.read.parquet(cache).count() == 2 * distinct


def test_documents_of_a_folder(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").where("doc_id % 9 = 0").collect()}
    rows = token_counts.document_token_counts(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    wanted = dict(zip(texts, by_library("byte_bpe_50k.json", list(texts.values()))))
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows if r.doc_id in wanted} == wanted
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in rows if r.doc_id in texts)
