"""Rearranged texts against a plain version that finds the words one by one."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from votestar.llm import fill_in_middle as fim

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    h = [int(sha(f"42:{doc_id}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or h[2] % 100 >= 50 or "<P>" in text or "<S>" in text or "<M>" in text:
        return doc_id, len(words), "plain", None, None, sha(text), sha(text)
    one, other = sorted((h[0] % (len(words) + 1), h[1] % (len(words) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (words[:one], words[one:other], words[other:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(words), form, len(prefix), len(middle), sha(output), sha(text)


def test_documents_equal_plain_version(spark, scratch_dir):
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab é漢\n\t\x0b\x1c<PSM>😀", k=draw.randrange(60))) for _ in range(600)]
    texts += [None, "", " ", "  \n ", "one", " one ", "a <P> b c d", "<M>", "word " * 60_001, "x" * 300_000]
    rows = [(i, text) for i, text in enumerate(texts * 2)] + [(3, texts[3]), (3, "same key, other text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = sorted(map(tuple, fim.document_middles(spark, scratch_dir).collect()), key=str)
    assert got == sorted((expected(*row) for row in rows), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_own_columns_and_shares(spark):
    df = spark.createDataFrame([(None, "a b c", 1, "mine"), (1, None, 2, "mine")], "id long, body string, form int, block string")
    made = fim.fill_in_middle(df, "id", "body", share=100, suffix_first=0).withColumn("back", fim.original())
    rows = {r.id: r for r in made.collect()}
    assert made.columns == ["id", "body", "block", "n_words", "form", "prefix_chars", "middle_chars", "output", "back"]
    assert rows[None].form == "psm" and rows[None].back == "a b c" and rows[None].block == "mine"
    assert rows[1].form == "plain" and rows[1].output == ""
    assert fim.fill_in_middle(df.where(F.lit(False)), "id", "body").count() == 0
