"""Edge cases of the building-block operators, on small frames built here
(all values are made up for the tests), and checks on plan shapes."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from votestar.functions import parse_vote_count
from votestar.operators.dedup import latest_versions
from votestar.operators.dimensions import lookup_keys, max_per_key, merge_dimension
from votestar.operators.graph import connected_components
from votestar.operators.joins import left_join_prefer_left
from votestar.plans import growing_fact, mart, regional, results
from votestar.sources import read_votes
from votestar.spec import Dimension


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_left_side_wins_even_when_null(spark):
    left = spark.createDataFrame([("k", None, "p")], "key string, shared string, pos_y string")
    right = spark.createDataFrame([("k", "v", "r")], "key string, shared string, extra string")
    row = left_join_prefer_left(left, right, ["key"]).collect()[0]
    assert row.asDict() == {"key": "k", "shared": None, "pos_y": "p", "extra": "r"}


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, 1)], "key string, a int")
    right = spark.createDataFrame([(None, 2)], "key string, b int")
    assert [tuple(r) for r in left_join_prefer_left(left, right, ["key"]).collect()] == [(None, 1, None)]


def test_lookup_takes_numeric_max_and_keeps_rows(spark):
    dim = spark.createDataFrame([(9, "k"), (10, "k")], "ID bigint, key string")
    fact = spark.createDataFrame([("k",), ("unknown",), (None,)], "key string")
    spec = Dimension("d", ("key",), "ID_D")
    got = {r["key"]: r["ID_D"] for r in lookup_keys(fact, dim, spec).collect()}
    assert got == {"k": 10, "unknown": None, None: None}


def test_canonical_names_pair_maxima_independently(spark):
    members = spark.createDataFrame([("ANA", "ZE", "1"), ("BIA", "AL", "1"), ("ÁLVARO", None, "2"),
                                     ("ZE", "X", "2")],
                                    "NOME_CANDIDATO string, NOME_URNA_CANDIDATO string, "
                                    "NUM_TITULO_ELEITORAL_CANDIDATO string")
    got = {r[3]: (r[0], r[1], r[2]) for r in mart.canonical_candidates(members).collect()}
    # Binary order: 'Á' (U+00C1) sorts after 'Z'.
    assert got == {"1": (1, "BIA", "ZE"), "2": (2, "ÁLVARO", "X")}


def test_max_per_key_is_column_wise(spark):
    df = spark.createDataFrame([(9, "b", "k"), (10, "a", "k")], "ID bigint, name string, key string")
    row = max_per_key(df, "key").collect()[0]
    assert (row["ID"], row["name"]) == (10, "b")


def test_merge_renumbers_and_is_idempotent(spark):
    dim = Dimension("d", ("k",), "ID_D")
    stored = spark.createDataFrame([(1, "b")], "ID bigint, k string")
    new = spark.createDataFrame([("a",)], "k string")
    once = merge_dimension(new, stored, dim)
    assert {r["k"]: r["ID"] for r in once.collect()} == {"a": 1, "b": 2}
    twice = merge_dimension(new, once, dim)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_fact_append_doubles_but_mart_build_replaces(spark, sf0001):
    store = mart.mart_store(spark, "growing_fact", sf0001)
    batch = growing_fact.fact_append_batch(spark, sf0001).count()
    before = store.read("fact_candidatos").count()
    growing_fact.fact_append_batch(spark, sf0001)
    assert batch > 0 and store.read("fact_candidatos").count() == before + batch
    a = mart.candidate_mart_build(spark, sf0001).count()
    b = mart.candidate_mart_build(spark, sf0001).count()
    assert a == b


def test_no_python_evaluation_in_plans(spark, sf0001):
    for job in (mart.candidate_vote_totals, regional.all_levels, results.candidate_vote_share,
                results.proportional_seat_allocation):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_slice_filters_reach_the_scan(spark, sf0001):
    plan = _plan(regional.slice_votes_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(ANO_ELEICAO), IsNotNull(CODIGO_CARGO)" in plan
    assert "EqualTo(ANO_ELEICAO,2010)" in plan and "EqualTo(CODIGO_CARGO,6)" in plan


def test_long_chain_is_one_component(spark):
    nodes = spark.range(300).select(F.col("id").alias("node"), F.col("id").alias("label"))
    edges = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(nodes, edges).where("label <> 0").count() == 0


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 7 ",)], "c string")
    assert [r[0] for r in df.select(parse_vote_count("c")).collect()] == [12, None, 7]


def test_rows_without_a_key_are_spread(spark):
    fact = spark.range(2000).selectExpr("id", "if(id % 100 = 0, id, null) k")
    members = spark.range(200).selectExpr("id * 100 k", "id ID")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup_keys(fact, members, Dimension("d", ("k",), "ID_D"))
        assert len(re.findall(r"hashpartitioning\(k#\d+L, _spread", _plan(found))) == 2
        assert found.where("ID_D IS NOT NULL").count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_latest_versions_sort_after_the_shuffle(spark, sf0001):
    """A sort before it would hold a whole input file in one task."""
    plan = latest_versions(read_votes(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning")
    assert "Sort" in above and "Sort" not in below
