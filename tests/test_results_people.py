"""Election results and people reports against SQL statements of their expected results, and the
algorithmic jobs against brute-force versions."""

from __future__ import annotations

import pytest

from votestar.plans import people, results
from tests.oracle import assert_same

SQL_JOBS = [
    (results.votes_by_candidate, results.VOTES_BY_CANDIDATE_SQL),
    (results.votes_by_party, results.VOTES_BY_PARTY_SQL),
    (results.votes_by_coalition, results.VOTES_BY_COALITION_SQL),
    (results.unmatched_vote_numbers, results.UNMATCHED_VOTE_NUMBERS_SQL),
    (results.candidates_without_votes, results.CANDIDATES_WITHOUT_VOTES_SQL),
    (results.candidate_vote_share, results.CANDIDATE_VOTE_SHARE_SQL),
    (results.election_winners, results.ELECTION_WINNERS_SQL),
    (results.runoff_required, results.RUNOFF_REQUIRED_SQL),
    (results.blank_null_rates, results.BLANK_NULL_RATES_SQL),
    (results.party_vote_share_by_state, results.PARTY_VOTE_SHARE_BY_STATE_SQL),
    (results.effective_number_of_parties, results.EFFECTIVE_NUMBER_OF_PARTIES_SQL),
    (results.top_candidates_by_state, results.TOP_CANDIDATES_BY_STATE_SQL),
    (results.candidate_strongholds, results.CANDIDATE_STRONGHOLDS_SQL),
    (people.candidate_career_history, people.CANDIDATE_CAREER_HISTORY_SQL),
    (people.party_switchers, people.PARTY_SWITCHERS_SQL),
    (people.candidate_profile_summary, people.CANDIDATE_PROFILE_SUMMARY_SQL),
    (people.elected_by_party, people.ELECTED_BY_PARTY_SQL),
    (people.coalition_members_expanded, people.COALITION_MEMBERS_EXPANDED_SQL),
    (people.candidate_vote_swing, people.CANDIDATE_VOTE_SWING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_against_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _dhondt(votes: dict, seats: int) -> dict:
    won = {p: 0 for p in votes}
    for _ in range(seats):
        best = max(votes, key=lambda p: (votes[p] / (won[p] + 1), votes[p], -int(p)))
        won[best] += 1
    return won


def test_seat_allocation_matches_sequential(spark, sf001):
    got = results.proportional_seat_allocation(spark, sf001).collect()
    by_contest = {}
    for r in got:
        by_contest.setdefault((r["ANO_ELEICAO"], r["CODIGO_CARGO"], r["SIGLA_UE"]), {})[r["NUMERO_PARTIDO"]] = (
            r["QTDE_VOTOS"], r["CADEIRAS"])
    cands = spark.read.parquet(f"{sf001}/candidatos.parquet").where(
        "CODIGO_CARGO IN ('6','7','8','13') AND COD_SIT_TOT_TURNO IN ('1','3','5')").select(
        "ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", "NUMERO_CANDIDATO").distinct().groupBy(
        "ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE").count().collect()
    seats = {(r[0], r[1], r[2]): r[3] for r in cands}
    assert by_contest
    for key, parties in by_contest.items():
        expected = _dhondt({p: v for p, (v, _) in parties.items()}, seats.get(key, 0))
        assert {p: s for p, (_, s) in parties.items()} == expected, key
        assert all(v > 0 for v, _ in parties.values())


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return groups


def test_identity_resolution_matches_union_find(spark, odd):
    import re
    got = {(r["TIPO"], r["VALOR"]): r["PESSOA"] for r in people.candidate_identity_resolution(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/candidatos.parquet").select(
        "CPF_CANDIDATO", "NUM_TITULO_ELEITORAL_CANDIDATO").collect()
    nodes, edges = set(), []
    for cpf, tit in rows:
        a = b = None
        if cpf is not None:
            n = re.sub(r"[.\-\s]", "", cpf)
            if re.fullmatch(r"[0-9]{11}", n):
                a = "CPF:" + n
        if tit is not None and re.fullmatch(r"[0-9]+", tit):
            b = "TITULO:" + (tit if len(tit) >= 12 else tit.zfill(12))
        for x in (a, b):
            if x:
                nodes.add(x)
        if a and b:
            edges.append((a, b))
    expected = {}
    for members in _components(edges, nodes).values():
        name = min(members)
        for m in members:
            expected[tuple(m.split(":", 1))] = name
    assert got == expected


def test_coalition_components_match_union_find(spark, odd):
    got = {(r[0], r[1]): r[2] for r in people.coalition_party_components(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/legendas.parquet").select(
        "ANO_ELEICAO", "NUMERO_PARTIDO", "SEQUENCIAL_COLIGACAO").collect()
    nodes, edges = set(), []
    for year, party, seq in rows:
        if year is None or party is None:
            continue
        nodes.add(("P", year, party))
        if seq is not None:
            nodes.add(("C", year, seq))
            edges.append((("P", year, party), ("C", year, seq)))
    expected = {}
    for members in _components(edges, nodes).values():
        ps = [m for m in members if m[0] == "P"]
        best = min(ps, key=lambda m: (int(m[2]), m[2]))
        for m in ps:
            expected[(m[1], m[2])] = best[2]
    assert got == expected


def test_added_political_and_municipal_reports(spark, odd):
    assert_same(results.votes_by_political_level(spark, odd), odd, results.VOTES_BY_POLITICAL_LEVEL_SQL)
    assert_same(results.leaders_by_municipality(spark, odd), odd, results.LEADERS_BY_MUNICIPALITY_SQL)
