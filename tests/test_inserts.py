"""Inserting few members against numbering all members again."""

from __future__ import annotations

import random

import pytest

from votestar.operators import inserts
from votestar.operators.dimensions import extract_dimension, merge_dimension
from votestar.spec import Dimension

SCHEMA = "k string, v string, n bigint"
DIM = Dimension("d", ("k", "v", "n"), "D", key=("k",), order=("v", "k", "n"))


def members(seed: int, count: int) -> list[tuple]:
    """Made-up members with nulls, zero bytes, accents and negative numbers."""
    draw = random.Random(seed)
    text = lambda: draw.choice([None, "", "a", "a\0", "a\0b", "ab", "é", "z", "\U0001f600"])
    return [(text(), text(), draw.choice([None, -5, -1, 0, 3, 10, 1 << 40])) for _ in range(count)]


@pytest.mark.parametrize("old,new", [(300, 40), (300, 0), (0, 40), (5, 300)])
def test_equals_full_renumbering(spark, old, new):
    stored = extract_dimension(spark.createDataFrame(members(1, old), SCHEMA), DIM).checkpoint()
    batch = spark.createDataFrame(members(2, new), SCHEMA)
    expected = sorted(map(tuple, merge_dimension(batch, stored, DIM).collect()))
    assert sorted(map(tuple, inserts.insert_members(batch, stored, DIM).collect())) == expected
    assert sorted(map(tuple, inserts.insert_members(batch, stored, DIM, most=3).collect())) == expected


def test_stored_members_are_not_sorted(spark, scratch_dir, capsys):
    stored = extract_dimension(spark.createDataFrame(members(1, 300), SCHEMA), DIM)
    stored.write.parquet(f"{scratch_dir}/d")
    merged = inserts.insert_members(spark.createDataFrame([("new", "m", 1)], SCHEMA), spark.read.parquet(f"{scratch_dir}/d"), DIM)
    merged.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Sort" not in plan and "Exchange" not in plan
