"""A fact that grows by slices while its dimensions are rebuilt."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import assert_same
from votestar.plans import growing_fact, mart
from votestar.sources import read_candidates, read_votes
from votestar.sources.store import VersionedStore


def same_rows(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_appends_equal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(growing_fact.fact_append_batch(spark, folder), folder, growing_fact.FACT_APPEND_BATCH_SQL)
        assert_same(growing_fact.appended_fact_rekey(spark, folder), folder, growing_fact.APPENDED_FACT_REKEY_SQL)


def test_appended_rows_survive_changed_input(spark, sf0001, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/store")
    votes, candidates = read_votes(spark, sf0001), read_candidates(spark, sf0001)
    growing_fact.rebuild_dimensions(store, votes, candidates)
    assert store.read(mart.SCHEMA.fact).isEmpty()
    once = growing_fact.append_slice(store, "2010", "6").count()
    growing_fact.append_slice(store, "2010", "6")
    growing_fact.append_slice(store, "2014", "3")
    # The next input has lost the year 2010, whose appended rows stay all the same.
    late = F.col("ANO_ELEICAO") > "2010"
    growing_fact.rebuild_dimensions(store, votes.where(late), candidates.where(late))
    fact = store.read(mart.SCHEMA.fact)
    members = store.read("dim_info_ano").select(F.col("ID").alias("ID_DIM_INFO_ANO"), "ANO_ELEICAO")
    years = dict(map(tuple, fact.join(members, "ID_DIM_INFO_ANO").groupBy("ANO_ELEICAO").count().collect()))
    assert once > 0 and years["2010"] % 2 == 0 and 0 < years["2010"] <= 2 * once and set(years) == {"2010", "2014"}
    growing_fact.rebuild_dimensions(store, votes.where(late), candidates.where(late))
    assert same_rows(fact, store.read(mart.SCHEMA.fact))


def test_a_stopped_append_stays_invisible(spark, sf0001, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/store")
    growing_fact.rebuild_dimensions(store, read_votes(spark, sf0001), read_candidates(spark, sf0001))
    rows = growing_fact.append_slice(store, "2010", "6")
    store.write(store.new_version(), mart.SCHEMA.fact, rows)  # stopped before its commit
    assert same_rows(store.read(mart.SCHEMA.fact), rows)
