"""Joins across extracts and the generic star-schema builder jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from votestar.operators.keys import assign_dense_ids
from votestar.plans import builder, joined
from tests.oracle import assert_same


def test_joins(spark, sf001):
    assert_same(joined.votes_x_candidates(spark, sf001), sf001, joined.VOTES_X_CANDIDATES_SQL)
    assert_same(joined.votes_x_coalitions(spark, sf001), sf001, joined.VOTES_X_COALITIONS_SQL)
    assert_same(joined.candidates_x_coalitions(spark, sf001), sf001, joined.CANDIDATES_X_COALITIONS_SQL)
    assert_same(joined.candidates_x_coalitions_by_round(spark, sf001), sf001,
                joined.CANDIDATES_X_COALITIONS_BY_ROUND_SQL)


def test_builder_jobs(spark, odd):
    assert_same(builder.geography_dimension_build(spark, odd), odd, builder.GEOGRAPHY_DIMENSION_BUILD_SQL)
    assert_same(builder.dimension_extract(spark, odd), odd, builder.DIMENSION_EXTRACT_SQL)
    assert_same(builder.dimension_members_distinct(spark, odd), odd, builder.DIMENSION_MEMBERS_DISTINCT_SQL)
    assert_same(builder.dimension_max_per_key(spark, odd), odd, builder.DIMENSION_MAX_PER_KEY_SQL)
    assert_same(builder.dimension_batch_union(spark, odd), odd, builder.DIMENSION_BATCH_UNION_SQL)
    assert_same(builder.surrogate_id_assignment(spark, odd), odd, builder.SURROGATE_ID_ASSIGNMENT_SQL)
    assert_same(builder.surrogate_key_lookup(spark, odd), odd, builder.SURROGATE_KEY_LOOKUP_SQL)


def test_dense_ids_do_not_depend_on_split(spark):
    # Text keys sort in binary order: '10' < '2' < '9'.
    df = spark.createDataFrame([("9",), ("10",), ("2",), (None,)], "k string")
    for parts in (1, 3, 7):
        got = {r["k"]: r["ID"] for r in assign_dense_ids(df.repartition(parts), ["k"]).collect()}
        assert got == {None: 1, "10": 2, "2": 3, "9": 4}
    empty = spark.createDataFrame([], "k string")
    assert assign_dense_ids(empty, ["k"]).count() == 0


def test_dense_ids_many_ranges(spark):
    df = spark.range(0, 20000).select(F.format_string("%05d", (F.col("id") * 7919) % 20000).alias("k"))
    ids = assign_dense_ids(df.repartition(13), ["k"]).orderBy("k").collect()
    assert [r["ID"] for r in ids] == list(range(1, 20001))


def test_dense_ids_with_a_hot_group(spark):
    # A third of the rows are one identical value (made-up keys for the test).
    hot = spark.range(0, 10000).select(F.lit("m").alias("k"))
    rest = spark.range(0, 20000).select(F.format_string("%05d", "id").alias("k"))
    ids = assign_dense_ids(hot.unionByName(rest).repartition(7), ["k"]).collect()
    assert sorted(r["ID"] for r in ids) == list(range(1, 30001))
    hot_ids = sorted(r["ID"] for r in ids if r["k"] == "m")
    assert hot_ids == list(range(20001, 30001))
