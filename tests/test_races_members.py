"""Race studies, person history, the municipal mart and slice joins."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.oracle import assert_same
from votestar.functions import parse_number
from votestar.plans import joined, mart, members, municipal_mart, races
from votestar.sources.csv import read_csv_extract, write_csv

SQL_JOBS = [
    (races.turnout_by_municipality, races.TURNOUT_BY_MUNICIPALITY_SQL),
    (races.extract_correction_impact, races.EXTRACT_CORRECTION_IMPACT_SQL),
    (races.mayoral_race_panel, races.MAYORAL_RACE_PANEL_SQL),
    (members.candidate_attribute_history, members.CANDIDATE_ATTRIBUTE_HISTORY_SQL),
    (members.stored_dimension_repair, members.STORED_DIMENSION_REPAIR_SQL),
    (municipal_mart.municipal_vote_mart_build, municipal_mart.MUNICIPAL_VOTE_MART_SQL),
    (mart.candidate_mart_complete_build, mart.CANDIDATE_MART_COMPLETE_SQL),
    (joined.slice_joined_extract, joined.SLICE_JOINED_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_against_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_transfer_rates_find_the_best_grid_point():
    rng = np.random.default_rng(5)
    before = rng.dirichlet([1, 1, 1], 40)
    after = rng.dirichlet([1, 2], 40)

    def error(rates):
        return ((after - before @ rates) ** 2).sum()
    found = races.transfer_rates(before.T @ before, before.T @ after)
    assert (found >= 0).all() and np.allclose(found.sum(axis=1), 1)
    steps = np.linspace(0, 1, 41)
    best = min(error(np.array([[p, 1 - p] for p in point])) for point in itertools.product(steps, repeat=3))
    assert error(found) <= best + 1e-6 * 40


def test_vote_transfer_recovers_a_known_split(spark):
    # Made-up ballots: voters of 10 go to 12, voters of 11 split evenly.
    rows = []
    for section, (a, b) in enumerate([(100, 0), (50, 50), (0, 100), (80, 20)]):
        counts = {("1", "10"): a, ("1", "11"): b, ("2", "12"): a + b / 2, ("2", "13"): b / 2}
        rows += [("2010", "3", "XX", "XX", "1", str(section), turn, number, str(int(n)), None, None)
                 for (turn, number), n in counts.items()]
    votes = spark.createDataFrame(rows, "ANO_ELEICAO string, CODIGO_CARGO string, SIGLA_UE string, UF string, "
                                  "NUM_ZONA string, NUM_SECAO string, NUM_TURNO string, NUMERO_CANDIDATO string, "
                                  "QTDE_VOTOS string, DATA_GERACAO string, HORA_GERACAO string")
    found = {(r.DE, r.PARA): r.TAXA for r in races.vote_transfer(votes).collect()}
    assert found == {("10", "12"): pytest.approx(1, abs=0.01), ("10", "13"): pytest.approx(0, abs=0.01),
                     ("11", "12"): pytest.approx(0.5, abs=0.01), ("11", "13"): pytest.approx(0.5, abs=0.01)}


def test_csv_files_with_different_headers(spark, scratch_dir):
    # Made-up values for the test.
    write_csv(spark.createDataFrame([("1", "NA", "40.0")], "a string, b string, n string"), f"{scratch_dir}/x")
    write_csv(spark.createDataFrame([("1.5", "line\nbreak", "007")], "n string, b string, a string"), f"{scratch_dir}/y")
    got = read_csv_extract(spark, [f"{scratch_dir}/x", f"{scratch_dir}/y"], ["a", "b", "n"], null_tokens=["NA"],
                           numbers={"n": "bigint"})
    assert sorted(map(tuple, got.collect())) == [("007", "line\nbreak", None), ("1", None, 40)]


def test_numbers_of_a_chosen_type(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame([(t,) for t in (" 7 ", "+5", "-1", "40.0", ".5", "5.", "1e2", "x", "", "1\n", None)], "t string")
    got = df.select(parse_number("t", "bigint"), parse_number("t")).collect()
    assert [r[0] for r in got] == [7, 5, -1, 40, None, 5, 100, None, None, None, None]
    assert [r[1] for r in got] == [7, 5, -1, 40, 0.5, 5, 100, None, None, None, None]
