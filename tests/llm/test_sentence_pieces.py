"""Ids of marked words against the SentencePiece library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from votestar.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    return SentencePieceProcessor(model_file=MODEL)


def texts(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abething    \n\té漢▁😀s<>/x1.\x00", k=draw.randrange(30))) for _ in range(count)]


def test_words_join_to_the_library_s_ids(plain):
    table = sentence_pieces.WordTable(plain, most=20_000)  # starts afresh many times
    found = [ids for i in range(0, 6000, 50) for ids in table.encode(texts(2, 6000)[i:i + 50])]
    assert found == [bytes(memoryview(b"".join(n.to_bytes(4, "little") for n in plain.encode(t)))) for t in texts(2, 6000)]


def test_documents_equal_the_library(spark, scratch_dir, plain):
    rows = list(enumerate([None, "", " ", "a ", " a", "<s> </s> <unk>", "word " * 50_000, "x" * 100_000, *texts(5, 500)]))
    rows.append(rows[5])
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = plain.encode(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(plain.decode(ids))))
    got = sentence_pieces.document_piece_ids(spark, scratch_dir).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_decoding_apart_and_own_columns(spark):
    df = spark.createDataFrame([(1, "one two", "mine"), (2, None, "mine")], "id long, text string, ids string")
    coded = sentence_pieces.encode_texts(df, MODEL, ids="numbers")
    back = sentence_pieces.decode_ids(coded, MODEL, ids="numbers").orderBy("id").collect()
    assert [(r.ids, r.decoded) for r in back] == [("mine", "one two"), ("mine", "")]
    assert sentence_pieces.decode_ids(coded.limit(0), MODEL, ids="numbers").count() == 0
