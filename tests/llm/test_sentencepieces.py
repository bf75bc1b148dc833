"""The SentencePiece codec against the library that the model file is made for."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rutalake.llm import sentencepieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_random_texts_are_encoded_and_decoded_alike(library):
    codec, draw = sentencepieces.PieceCodec(MODEL), random.Random(1)
    letters = "aeinorstthxX    \n\t▁é𝒳ﬁ\x00<>_s'.,19²\r　﻿"
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(5000)]
    for text in [*texts, "", " ", "<s> </s> <unk> <0x41>", "x" * 50_000, " " * 3001, "ab" * 9_999]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:80])
        assert codec.decode(ids) == library.decode(ids.tolist()), repr(text[:80])


def test_random_ids_are_decoded_alike(library):
    codec, draw = sentencepieces.PieceCodec(MODEL), random.Random(2)
    for _ in range(5000):
        ids = [draw.choice([draw.randrange(600), draw.randrange(32_000)]) for _ in range(draw.randrange(12))]
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_columns_with_missing_texts(spark, library):
    texts = [None, "", "two words", "two words", "é\n" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = rows.select("doc_id", sentencepieces.encode(F.col("text"), MODEL).alias("ids"))
    found = encoded.select("*", sentencepieces.decode(F.col("ids"), MODEL).alias("back")).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [library.encode(t or "") for t in texts]
    assert [r.back for r in found] == [t or "" for t in texts]
    assert encoded.limit(0).isEmpty()


def test_digests_are_written_in_small_batches(spark, library, scratch):
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sentencepieces.token_digests(spark, scratch)
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {1: len(library.encode("two words")), 2: 0}
