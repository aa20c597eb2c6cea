"""Shards against a plain best fit decreasing over all groups."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from votestar.llm import shards


def plain_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Each size enters the fullest bin that holds it."""
    room, out = [], []
    for size in sizes:
        fits = [(left, i) for i, left in enumerate(room) if left >= size]
        if not fits:
            room.append(capacity)
            fits = [(capacity, len(room) - 1)]
        best = min(fits)[1]
        room[best] -= size
        out.append(best)
    return out


def test_best_fit_takes_the_tightest_bin():
    assert shards.best_fit_decreasing([7, 6, 3, 4 - 1, 1], 10) == [0, 1, 0, 1, 1]
    for seed in range(40):
        draw = random.Random(seed)
        sizes = sorted((draw.randrange(1, 30) for _ in range(200)), reverse=True)
        capacity = draw.randrange(30, 400)
        assert shards.best_fit_decreasing(sizes, capacity) == plain_best_fit(sizes, capacity)


def test_groups_stay_whole_and_balance(spark):
    rows = [(i, f"g{i % 700}", i % 97 + 1) for i in range(5000)] + [(-1, None, 5)]
    df = spark.createDataFrame(rows, "id long, grp string, size long")
    got = shards.assign_shards(df, "grp", "size", 4).toPandas()
    assert len(got) == len(rows) and got.groupby("grp", dropna=False)["shard"].nunique().max() == 1
    assert all(sorted(part) == list(range(len(part))) for _, part in got.groupby("shard")["slot"])
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= df.groupBy("grp").agg(F.sum("size")).agg(F.max("sum(size)")).first()[0]
    assert shards.assign_shards(df.limit(0), "grp", "size", 4).count() == 0


def test_a_large_group_leaves_the_other_bins_equal():
    packed = shards.fewest_bins([(500, 1), (90, 2), (10, 40)], 6)
    load = [0] * 6
    for size, count, number in packed:
        load[number] += size * count
    assert load[0] == 500 and max(load[1:]) - min(load[1:]) <= 20
    assert shards.fewest_bins([(5, 1)], 3) == [(5, 1, 0)] and shards.fewest_bins([(5, 2), (1, 1)], 1) == [(5, 2, 0), (1, 1, 0)]


def test_groups_enter_the_bins_of_a_plain_packing(spark):
    draw = random.Random(2)
    sizes = {f"g{i}": draw.choice([1, 2, 3, 50, draw.randrange(1, 4000)]) for i in range(900)}
    # Columns with the names of the operator's own are passed through.
    df = spark.createDataFrame([(g, n, "a", "b") for g, n in sizes.items()], "_group string, size long, key string, row string")
    got = {r["_group"]: r for r in shards.assign_shards(df, "_group", "size", 5).collect()}
    order = sorted(sizes, key=lambda g: (-sizes[g], g))
    packed = shards.fewest_bins(sorted(((n, list(sizes.values()).count(n)) for n in set(sizes.values())), reverse=True), 5)
    load = [0] * 5
    for size, count, number in packed:
        load[number] += size * count
    expected = dict(zip(order, plain_best_fit([sizes[g] for g in order], max(load))))
    assert {g: r.shard for g, r in got.items()} == expected and all((r.key, r.row) == ("a", "b") for r in got.values())


def test_documents(spark, scratch_dir):
    draw = random.Random(3)
    texts = [None, "", "é" * 50, "x" * 20_000, *("w" * draw.randrange(1, 900) + str(i) for i in range(600))]
    rows = list(enumerate(texts + texts[:300])) + [(7, texts[7]), (7, "another text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = shards.document_shards(spark, scratch_dir).collect()
    plain = sorted((doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc_id, text in rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == plain
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)} and {r.shard for r in got} == set(range(16))
    places: dict[int, list] = {}
    bins: dict[tuple, set] = {}
    for r in got:
        places.setdefault(r.shard, []).append(r.slot)
        bins.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and all(len(b) == 1 for b in bins.values())
