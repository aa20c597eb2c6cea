"""The candidate mart and its source against SQL statements of their expected results."""

from __future__ import annotations

from pyspark.sql import functions as F

from votestar.plans import mart
from tests.oracle import assert_same


def test_candidate_vote_totals(spark, sf001):
    assert_same(mart.candidate_vote_totals(spark, sf001), sf001, mart.CANDIDATE_VOTE_TOTALS_SQL)


def test_candidate_vote_totals_complete(spark, sf001):
    assert_same(mart.candidate_vote_totals_complete(spark, sf001), sf001,
                mart.CANDIDATE_VOTE_TOTALS_COMPLETE_SQL)


def test_dimensions(spark, sf001):
    assert_same(mart.dim_info_ano_build(spark, sf001), sf001, mart.DIM_INFO_ANO_SQL)
    assert_same(mart.dim_candidato_build(spark, sf001), sf001, mart.DIM_CANDIDATO_SQL)
    assert_same(mart.dim_votacao_build(spark, sf001), sf001, mart.DIM_VOTACAO_SQL)


def test_fact_and_mart(spark, sf001):
    assert_same(mart.fact_candidatos_build(spark, sf001), sf001, mart.FACT_CANDIDATOS_SQL)
    assert_same(mart.candidate_mart_build(spark, sf001), sf001, mart.FACT_CANDIDATOS_SQL)


def test_refresh_equals_full_build(spark, sf001):
    assert_same(mart.candidate_mart_incremental_refresh(spark, sf001), sf001, mart.FACT_CANDIDATOS_SQL)


def test_refresh_with_corrected_slices_equals_full_build(spark, sf0001):
    """A slice that lands again with other counts (doubled here, made up for the
    test) takes the place of the earlier one in all four tables."""
    votes, cands = mart._mart_inputs(spark, sf0001)
    corrected = votes.withColumn("QTDE_VOTOS", F.when(F.col("ANO_ELEICAO") == "2014", F.concat("QTDE_VOTOS", F.lit("0")))
                                 .otherwise(F.col("QTDE_VOTOS")))
    refreshed = mart.mart_store(spark, "corrected_refresh", sf0001)
    mart.build_mart(refreshed, votes, cands)
    new = F.col("ANO_ELEICAO") == "2014"
    mart.refresh_mart(refreshed, corrected.where(new), cands.where(new))
    rebuilt = mart.mart_store(spark, "corrected_rebuild", sf0001)
    mart.build_mart(rebuilt, corrected, cands)
    for name in ("dim_info_ano", "dim_candidato", "dim_votacao", "fact_candidatos"):
        a, b = refreshed.read(name), rebuilt.read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_mart_covers_all_years_of_its_offices(spark, odd):
    assert_same(mart.fact_candidatos_build(spark, odd), odd, mart.FACT_CANDIDATOS_SQL)


def test_stored_dimension_jobs(spark, sf001):
    assert_same(mart.candidate_name_canonicalization(spark, sf001), sf001,
                mart.CANDIDATE_NAME_CANONICALIZATION_SQL)
    first = mart.dimension_incremental_merge(spark, sf001)
    assert_same(first, sf001, mart.DIMENSION_INCREMENTAL_MERGE_SQL)
    again = mart.dimension_incremental_merge(spark, sf001)
    assert_same(again, sf001, mart.DIMENSION_INCREMENTAL_MERGE_SQL)


def test_star_view_and_integrity(spark, odd):
    view = mart.candidate_mart_view(spark, odd)
    fact = mart.fact_candidatos_build(spark, odd)
    assert view.count() == fact.count()
    report = mart.mart_integrity_report(spark, odd).collect()
    assert len(report) == 7 and all(r["OK"] for r in report), report


def test_rerun_leaves_identical_tables_and_partial_runs_stay_invisible(spark, sf0001):
    store = mart.mart_store(spark, "candidate_mart_rerun_check", sf0001)
    votes, cands = mart._mart_inputs(spark, sf0001)
    mart.build_mart(store, votes, cands)
    first = store.current_version()
    mart.build_mart(store, votes, cands)
    second = store.current_version()
    assert first != second
    for name in ("dim_info_ano", "dim_candidato", "dim_votacao", "fact_candidatos"):
        a, b = store.read(name, first), store.read(name, second)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    # A run stopped after writing some tables never becomes current.
    stopped = store.new_version()
    store.write(stopped, "dim_candidato", store.read("dim_candidato", second).limit(1))
    assert store.current_version() == second
