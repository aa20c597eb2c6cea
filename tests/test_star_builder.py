"""The storage-backed star builder: merging, overwriting, appending facts,
and converting all-numeric text columns."""

from __future__ import annotations

from votestar.operators.star_builder import StarBuilder
from votestar.plans.quality import to_numbers_if_all_parse
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension, StarSchema


def test_merge_then_idempotent(spark, scratch_dir):
    b = StarBuilder(VersionedStore(spark, f"{scratch_dir}/star"))
    dim = Dimension("dim_x", ("k",), "ID_X")
    # Made-up members for the test.
    b.create_dimension(spark.createDataFrame([("b",)], "k string"), dim)
    first = {r["k"]: r["ID"] for r in b.create_dimension(spark.createDataFrame([("a",)], "k string"), dim).collect()}
    assert first == {"a": 1, "b": 2}
    again = {r["k"]: r["ID"] for r in b.create_dimension(spark.createDataFrame([("a",)], "k string"), dim).collect()}
    assert again == first
    over = {r["k"]: r["ID"] for r in b.create_dimension(spark.createDataFrame([("z",)], "k string"), dim,
                                                          overwrite=True).collect()}
    assert over == {"z": 1}


def test_fact_append_and_rebuild(spark, scratch_dir):
    b = StarBuilder(VersionedStore(spark, f"{scratch_dir}/star"))
    dim = Dimension("dim_k", ("k", "v"), "ID_K", key=("k",))
    schema = StarSchema("fact_k", (dim,))
    # Made-up rows for the test; the unknown key gets a null foreign key.
    src = spark.createDataFrame([("a", "1"), ("b", "2"), (None, "3")], "k string, v string")
    b.build_dimensions(src, schema)
    b.append_fact(src, schema)
    appended = b.append_fact(src, schema)
    assert appended.count() == 6
    rebuilt = b.rebuild_fact(src, schema)
    assert b.store.read("fact_k").count() == 3 and b.append_fact(src, schema).count() == 6
    assert sorted((r[0] is None, r[0]) for r in rebuilt.collect()) == [(False, 1), (False, 2), (True, None)]


def test_numbers_if_all_parse(spark):
    # Made-up values for the test.
    df = spark.createDataFrame([("1", "1", "2.5"), ("2", "x", "3"), (None, "3", None)], "a string, b string, c string")
    out = to_numbers_if_all_parse(df)
    assert dict(out.dtypes) == {"a": "bigint", "b": "string", "c": "double"}
    assert [tuple(r) for r in out.collect()] == [(1, "1", 2.5), (2, "x", 3.0), (None, "3", None)]
