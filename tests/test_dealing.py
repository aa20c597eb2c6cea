"""How votes are dealt to tasks: once for all that follows, in parts of a bounded
size, whatever the input files hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from votestar.columns import CANDIDATE_COLUMNS, VOTE_COLUMNS
from votestar.operators import dealing, dedup
from votestar.operators.attribution import number_totals
from votestar.operators.dedup import exact_repeats, latest_versions
from votestar.operators.rollups import deal_for_levels, votes_all_levels
from votestar.plans import  people, quality, races, regional, results
from votestar.sources import read_votes


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_levels_within_a_state_need_no_further_shuffle(spark, odd):
    assert not [line for line in _exchanges(regional.all_levels(spark, odd)) if "NUM_ZONA" in line]


def test_levels_of_first_versions_need_no_further_shuffle(spark, odd):
    first = latest_versions(deal_for_levels(read_votes(spark, odd)), first=True, dealt=True)
    assert not [line for line in _exchanges(votes_all_levels(first)) if "NUM_ZONA" in line]


def test_totals_of_all_versions_are_held_after_the_shuffle(spark, odd):
    votes, _ = results._inputs(spark, odd, latest=False)
    plan = number_totals(votes)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in above and "HashAggregate" not in below


def test_only_repeated_rows_are_shuffled_whole(spark, odd):
    plan = quality.vote_extract_duplicates(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan.split("Exchange hashpartitioning")[1]


def test_repeats_are_told_apart_by_their_columns(spark, monkeypatch):
    rows = [("a", None), (None, "a"), ("b", None), ("b", None), (None, None), (None, None), (None, None), ("c", "d")]
    df = spark.createDataFrame(rows, "x string, y string")
    for held in (dedup.DIGESTS_HELD, 0):
        monkeypatch.setattr(dedup, "DIGESTS_HELD", held)
        assert set(map(tuple, exact_repeats(df).collect())) == {("b", None, 2), (None, None, 3)}


def test_large_tables_are_written_straight_to_their_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(dealing, "MOST_ROWS_PER_TASK", 100)
    counts = {rows: dealing.task_count(spark.range(rows)) for rows in (1_000, 5_000, 20_000, 50_000)}
    assert counts == {1_000: 101, 5_000: 200, 20_000: 201, 50_000: 501}


def test_swing_compares_many_versions_in_tasks_written_straight(spark, scratch_dir, monkeypatch):
    row = {"ANO_ELEICAO": "2010", "CODIGO_CARGO": "6", "NUM_TURNO": "1", "NUMERO_CANDIDATO": "1010"}
    for name, columns, rows in (("votacao_secao", VOTE_COLUMNS, 2000), ("candidatos", CANDIDATE_COLUMNS, 1)):
        values = [(F.col("id") if c == "NUM_SECAO" else F.lit(row.get(c, "10"))).cast("string").alias(c) for c in columns]
        spark.range(rows).select(*values).write.parquet(f"{scratch_dir}/{name}.parquet")
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 5)
    context = spark.sparkContext
    context.setJobGroup(scratch_dir, "swing")
    try:
        people.candidate_vote_swing(spark, scratch_dir).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(scratch_dir) for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) == 200


@pytest.mark.parametrize("job", [
    results.proportional_seat_allocation,
    people.candidate_vote_swing,
    results.effective_number_of_parties,
    races.extract_correction_impact,
])
def test_versions_are_compared_in_tasks_of_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch, job):
    contest = {"ANO_ELEICAO": "2010", "CODIGO_CARGO": "6", "NUM_TURNO": "1", "SIGLA_UE": "AA", "NUMERO_CANDIDATO": "1010"}

    def write(name, columns, rows, **values):
        rows.select(*[values.get(c, F.lit(contest.get(c, "10"))).cast("string").alias(c) for c in columns]
                    ).write.parquet(f"{scratch_dir}/{name}.parquet")

    write("votacao_secao", VOTE_COLUMNS, spark.range(2000), NUM_SECAO=F.col("id"))
    write("candidatos", CANDIDATE_COLUMNS, spark.range(1))
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    context = spark.sparkContext
    context.setJobGroup(scratch_dir, job.__name__)
    try:
        job(spark, scratch_dir).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(scratch_dir) for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) > 20
