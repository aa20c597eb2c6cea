"""Coverage, outcome audit, party mart and recovered voter numbers."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duckdb_rows
from votestar.plans import audits, members, party_mart, results

JOBS = [(audits.extract_coverage_check, audits.EXTRACT_COVERAGE_CHECK_SQL),
        (party_mart.party_mart_build, party_mart.PARTY_MART_BUILD_SQL),
        (members.voter_number_recovery, members.VOTER_NUMBER_RECOVERY_SQL)]


@pytest.mark.parametrize("job,sql", JOBS)
def test_equal_sql(spark, sf0001, odd, job, sql):
    for folder in (sf0001, odd):
        assert_same(job(spark, folder), folder, sql)


def test_outcome_audit_equals_plain_version(spark, sf0001):
    """Winners picked one contest at a time, from totals and seats that other jobs give."""
    seats = {tuple(r)[:4]: r.CADEIRAS for r in results.proportional_seat_allocation(spark, sf0001).collect()}
    votes = {tuple(r)[:5]: r.QTDE_VOTOS for r in results.candidate_vote_share(spark, sf0001).collect()}
    _, rows = duckdb_rows(sf0001, "SELECT ANO_ELEICAO, CODIGO_CARGO, NUM_TURNO, SIGLA_UE, NUMERO_CANDIDATO, min(NUMERO_PARTIDO), "
                                  "coalesce(bool_or(COD_SIT_TOT_TURNO IN ('1', '3', '5')), false) FROM candidatos GROUP BY ALL")
    groups: dict = {}
    for year, office, turn, unit, number, party, official in rows:
        by_party = office in ("6", "7", "8", "13") and turn == "1"
        groups.setdefault((year, office, turn, unit, party if by_party else None), []).append((number, official))
    expected = []
    for (year, office, turn, unit, party), standing in groups.items():
        places = (seats.get((year, office, unit, party), 0) if party else
                  sum(official for _, official in standing) if office in ("1", "3", "5", "11") else 0)
        count = lambda number: votes.get((year, office, turn, unit, number), 0)
        ranked = sorted(standing, key=lambda s: (-count(s[0]), s[0]))
        for i, (number, official) in enumerate(ranked):
            won = i < places and count(number) > 0
            if official or won:
                expected.append((year, office, turn, unit, number, count(number), official, won))
    assert sorted(map(tuple, audits.official_outcome_audit(spark, sf0001).collect())) == sorted(expected)
