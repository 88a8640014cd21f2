"""Counting tokens of texts with a cache of counts that outlives the run.

A count depends only on the text and the tokenizer, so it is stored under the digests
of both.  A run joins its texts to the stored counts, encodes each distinct text that
has none, once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.tables import fresh_folder, read_table

_REMEMBERED = 500_000

#: A single space between two other characters: byte-level tokenizers always begin a new piece there.
_PIECE_GAP = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts tokens as the tokenizer of a file does, without added begin or end tokens.

    ``name`` tells the kind: ``.json`` for the tokenizers library, ``.model`` for
    sentencepiece.  Byte-level tokenizers cut texts at each space between words
    before anything else, so their pieces are encoded once and remembered.
    """

    def __init__(self, name: str, content: bytes):
        self.pieces: dict[str, int] = {}
        self.by_piece = False
        if name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: [len(ids) for ids in model.encode(texts)]
            return
        import tokenizers

        model = tokenizers.Tokenizer.from_str(content.decode())
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        plan = json.loads(content)
        cut = plan.get("pre_tokenizer") or {}
        self.by_piece = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
                         and not plan.get("normalizer")
                         and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in plan.get("added_tokens", [])))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_piece:
            return self.encode(texts)
        return [self._by_piece(text) for text in texts]

    def _by_piece(self, text: str) -> int:
        first, *others = _PIECE_GAP.split(text)
        pieces = [first, *[f" {p}" for p in others]]
        known = self.pieces
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > _REMEMBERED:
                known.clear()
            new = list({p for p in pieces if p not in known})
            known.update(zip(new, self.encode(new)))
            return sum(map(known.__getitem__, pieces))


def _stored(spark: SparkSession, path: str, version: str) -> DataFrame | None:
    """Counts stored for a tokenizer, one per text; None if there is no cache yet."""
    try:
        rows = spark.read.schema("content string, version string, n_tokens long").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.where(F.col("version") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def with_token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of ``text`` by the tokenizer file, in a new or replaced column.

    A null counts as an empty text.  ``cache`` names a folder that all executors
    reach; it is created if it is missing, and only ever added to.  The tokenizer
    file is read here and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        sent = spark.sparkContext.broadcast((os.path.basename(tokenizer), file.read()))
    version = hashlib.sha256(sent.value[1]).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("content"), text.alias("text"))
    stored = _stored(spark, cache, version)
    missing = texts if stored is None else texts.join(stored, "content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        counter = TokenCounter(*sent.value)
        for batch in batches:
            n = [counter.count([text.as_py()])[0] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(n, pa.int64())], ["content", "n_tokens"])

    counted = missing.dropDuplicates(["content"]).mapInArrow(encode, "content string, n_tokens long")
    counted.select("content", F.lit(version).alias("version"), "n_tokens").write.mode("append").parquet(cache)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_tokens"]
    keyed = docs.select(F.struct(*kept).alias("row"), F.sha2(text, 256).alias("content"))
    return keyed.join(_stored(spark, cache, version), "content").select("row.*", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    Starts with an empty cache.  The tokenizer is ``byte_bpe_50k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names, unless given.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    narrow = with_token_counts(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                               fresh_folder(spark, "token-counts"))
    return narrow.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
