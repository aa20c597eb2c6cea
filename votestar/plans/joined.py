"""Votes, candidacies and coalitions joined across the extracts.

Votes are rolled up to the requested level *before* they meet the other
extracts, so each join sees one row per contest, place and ballot number.
Every join includes the office: one read holds several offices whose ballot
numbers repeat (president 45 and governor 45).  The left side wins shared
description columns, and null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votestar.columns import (
    BASE_VOTE_KEY,
    CANDIDATE_COALITION_KEYS,
    CANDIDATE_COLUMNS,
    COALITION_COLUMNS,
    LEVEL_COLUMNS,
    MUNICIPIO,
    UF,
    VOTE_CANDIDATE_KEYS,
)
from votestar.operators.joins import left_join_prefer_left
from votestar.operators.rollups import equals_all, votes_by_level
from votestar.plans.regional import busiest_state
from votestar.session import job_dir
from votestar.sources import read_candidates, read_coalitions, read_votes
from votestar.sources.store import VersionedStore
from votestar.sqltext import VOTE_SUM, cols


def votes_with_candidates(votes: DataFrame, candidates: DataFrame, level: int = MUNICIPIO) -> DataFrame:
    """Level totals left-joined with the candidacy of each ballot number."""
    totals = votes_by_level(votes, level)
    return left_join_prefer_left(totals, candidates, VOTE_CANDIDATE_KEYS)


def votes_with_coalitions(votes: DataFrame, coalitions: DataFrame, level: int = 0) -> DataFrame:
    """Level totals left-joined with the legend rows whose party number equals
    the ballot number (party-list votes and two-digit numbers can match)."""
    totals = votes_by_level(votes, level)
    return left_join_prefer_left(totals, coalitions, VOTE_CANDIDATE_KEYS,
                                 right_keys=["NUMERO_PARTIDO", "SIGLA_UE", "NUM_TURNO", "ANO_ELEICAO",
                                             "CODIGO_CARGO"])


def candidates_with_coalitions(candidates: DataFrame, coalitions: DataFrame,
                               match_round: bool = False) -> DataFrame:
    """Candidacies left-joined with their party's legend rows in the same
    contest; without ``match_round`` the coalition rows of both rounds match,
    doubling the candidate rows of two-round contests."""
    keys = CANDIDATE_COALITION_KEYS + (["NUM_TURNO"] if match_round else [])
    return left_join_prefer_left(candidates, coalitions, keys)


def _slice(df: DataFrame, year, office, state: str | None = None) -> DataFrame:
    """The rows of one year, office and state; what is None restricts nothing."""
    wanted = {"ANO_ELEICAO": year, "CODIGO_CARGO": office, "UF": state}
    cond = equals_all({column: value for column, value in wanted.items() if value is not None})
    return df if cond is None else df.where(cond)


def votes_x_candidates(spark: SparkSession, tables_dir: str, year=None, office=None, level: int = MUNICIPIO,
                       state: str | None = None) -> DataFrame:
    """Totals (by default per municipality) joined with each ballot number's
    candidacy, of one year, office and state where they are given."""
    return votes_with_candidates(_slice(read_votes(spark, tables_dir), year, office, state),
                                 _slice(read_candidates(spark, tables_dir), year, office), level)


def votes_x_coalitions(spark: SparkSession, tables_dir: str, year=None, office=None, level: int = 0,
                       state: str | None = None) -> DataFrame:
    """Totals (by default national) joined with matching party and coalition
    rows, of one year, office and state where they are given."""
    return votes_with_coalitions(_slice(read_votes(spark, tables_dir), year, office, state),
                                 _slice(read_coalitions(spark, tables_dir), year, office), level)


def candidates_x_coalitions(spark: SparkSession, tables_dir: str, year=None, office=None) -> DataFrame:
    """Candidacies with their party's coalition rows, the round ignored."""
    return candidates_with_coalitions(_slice(read_candidates(spark, tables_dir), year, office),
                                      _slice(read_coalitions(spark, tables_dir), year, office))


def candidates_x_coalitions_by_round(spark: SparkSession, tables_dir: str, year=None, office=None) -> DataFrame:
    """Candidacies with their party's coalition rows of the same round."""
    return candidates_with_coalitions(_slice(read_candidates(spark, tables_dir), year, office),
                                      _slice(read_coalitions(spark, tables_dir), year, office), match_round=True)


def slice_joined_extract(spark: SparkSession, tables_dir: str, year="2010", office="6", level: int = UF,
                         state: str | None = None) -> DataFrame:
    """One slice of one state, joined and stored for study.

    Stores votes with candidates, votes with coalitions (both of the state, at
    ``level``) and the whole slice's candidacies with coalitions; returns the
    first.  Without ``state`` it takes the one with most vote rows."""
    if state is None:
        state = busiest_state(_slice(read_votes(spark, tables_dir), year, office))
    store = VersionedStore(spark, job_dir(spark, "slice_joined", tables_dir, f"{year}-{office}-{level}-{state}"))
    version = store.new_version()
    tables = {
        "votes_x_candidates": votes_x_candidates(spark, tables_dir, year, office, level, state),
        "votes_x_coalitions": votes_x_coalitions(spark, tables_dir, year, office, level, state),
        "candidates_x_coalitions": candidates_x_coalitions(spark, tables_dir, year, office),
    }
    for name, table in tables.items():
        store.write(version, name, table)
    store.commit(version, list(tables))
    return store.read("votes_x_candidates", version)


def _join_sql(left_sql: str, left_cols, right: str, right_cols, keys, right_keys=None) -> str:
    right_keys = right_keys or keys
    extra = [c for c in right_cols if c not in left_cols and c not in right_keys]
    on = " AND ".join(f"l.{k} = r.{rk}" for k, rk in zip(keys, right_keys))
    return (f"SELECT {cols(left_cols, 'l.')}, {cols(extra, 'r.')} FROM ({left_sql}) l "
            f"LEFT JOIN {right} r ON {on}")


_L6 = LEVEL_COLUMNS[MUNICIPIO]
VOTES_X_CANDIDATES_SQL = _join_sql(
    f"SELECT {cols(_L6)}, {VOTE_SUM} AS QTDE_VOTOS FROM votacao_secao GROUP BY {cols(_L6)}",
    _L6 + ["QTDE_VOTOS"], "candidatos", CANDIDATE_COLUMNS, VOTE_CANDIDATE_KEYS)
VOTES_X_COALITIONS_SQL = _join_sql(
    f"SELECT {cols(BASE_VOTE_KEY)}, {VOTE_SUM} AS QTDE_VOTOS FROM votacao_secao GROUP BY {cols(BASE_VOTE_KEY)}",
    BASE_VOTE_KEY + ["QTDE_VOTOS"], "legendas", COALITION_COLUMNS, VOTE_CANDIDATE_KEYS,
    ["NUMERO_PARTIDO", "SIGLA_UE", "NUM_TURNO", "ANO_ELEICAO", "CODIGO_CARGO"])
CANDIDATES_X_COALITIONS_SQL = _join_sql(
    "SELECT * FROM candidatos", CANDIDATE_COLUMNS, "legendas", COALITION_COLUMNS, CANDIDATE_COALITION_KEYS)
CANDIDATES_X_COALITIONS_BY_ROUND_SQL = _join_sql(
    "SELECT * FROM candidatos", CANDIDATE_COLUMNS, "legendas", COALITION_COLUMNS,
    CANDIDATE_COALITION_KEYS + ["NUM_TURNO"])
_L2 = LEVEL_COLUMNS[UF]
_DEPUTIES = "ANO_ELEICAO = '2010' AND CODIGO_CARGO = '6'"
SLICE_JOINED_EXTRACT_SQL = _join_sql(
    f"SELECT {cols(_L2)}, {VOTE_SUM} AS QTDE_VOTOS FROM votacao_secao WHERE {_DEPUTIES} AND UF = (SELECT UF "
    f"FROM votacao_secao WHERE {_DEPUTIES} GROUP BY UF ORDER BY count(*) DESC, UF LIMIT 1) GROUP BY {cols(_L2)}",
    _L2 + ["QTDE_VOTOS"], "candidatos", CANDIDATE_COLUMNS, VOTE_CANDIDATE_KEYS)
