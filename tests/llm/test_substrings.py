"""Removal of repeated passages against a plain version that looks up every string."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from votestar.llm import substrings

NO_KEY = 1 << 62


def expected(rows) -> dict[tuple[int, bytes], tuple[bytes, int, int]]:
    """Kept bytes, removed bytes and removed runs of each (key, text)."""
    rows = {(NO_KEY if key is None else key, (text or "").encode()) for key, text in rows}
    first: dict[bytes, int] = {}
    for key, text in rows:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(first.get(text[i:i + 50], key), key)
    out = {}
    for key, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < key:
                gone[i:i + 50] = b"\1" * 50
        runs = sum(part != b"" for part in bytes(gone).split(b"\0"))
        out[key, text] = bytes(c for c, g in zip(text, gone) if not g), sum(gone), runs
    return out


def small_texts() -> list[tuple]:
    """Made-up texts in which passages, a template phrase and runs of one letter repeat."""
    draw = random.Random(3)
    words = [f"w{i}é" for i in range(60)]
    passages = [" ".join(draw.choices(words, k=30)) for _ in range(6)]
    rows = [(i, " ".join(draw.choice([draw.choice(passages), " ".join(draw.choices(words, k=9)),
                                      f"posted by the user {draw.randrange(9)} on day"]) for _ in range(6))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "a" * 300), (203, "b" + "a" * 120), (204, passages[0][:49]), (None, passages[1]),
             (None, passages[1]), (205, rows[0][1]), (205, rows[0][1]), (205, "other text, same key " + passages[2]), (206, "é" * 60)]
    return rows


@pytest.mark.parametrize("common", [0, 3, 40])
def test_equals_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(substrings, "_GROUP", 3000)  # several groups and ranges even here
    monkeypatch.setattr(substrings, "_RANGE", 1000)
    monkeypatch.setattr(substrings, "SPLITTERS", 7)
    monkeypatch.setattr(substrings, "COMMON", common)
    rows = small_texts()
    df = spark.createDataFrame([(*row, "own", 5) for row in rows], "doc_id long, text string, _group string, bucket int")
    got, plain = substrings.remove_repeats(df).collect(), expected(rows)
    assert len(got) == len(rows) and {(r._group, r.bucket) for r in got} == {("own", 5)}
    for r in got:
        key = NO_KEY if r.doc_id is None else r.doc_id
        assert (bytes(r.kept), r.n_removed, r.n_spans) == plain[key, (r.text or "").encode()], r.doc_id


def test_texts_longer_than_a_step(spark):
    draw = random.Random(4)
    long = "".join(map(chr, draw.choices(range(97, 123), k=int(2.2 * substrings._STEP))))  # random letters
    cut = substrings._STEP
    rows = [(1, long), (2, long[cut - 40:cut + 60] + "!" + long[-70:]), (3, long[:60] + "?" + long[2 * cut - 30:2 * cut + 30] + "end")]
    got = {r.doc_id: r for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[3].n_removed) == (0, 170, 120)
    assert bytes(got[2].kept) == b"!" and bytes(got[3].kept) == b"?end"


def test_documents(spark, scratch_dir):
    rows = small_texts()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    plain = expected(rows)
    want = sorted(((key, len((text or "").encode()), removed, runs, hashlib.sha256(kept).hexdigest())
                   for key, text in rows for kept, removed, runs in [plain[NO_KEY if key is None else key, (text or "").encode()]]), key=str)
    assert sorted(map(tuple, substrings.document_repeats(spark, scratch_dir).collect()), key=str) == want
    spark.createDataFrame(rows, "doc_id long, text string").where(F.lit(False)).write.parquet(f"{scratch_dir}/empty/documents.parquet")
    assert substrings.document_repeats(spark, f"{scratch_dir}/empty").count() == 0
