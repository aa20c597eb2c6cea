"""Votes by municipality as a star schema: elections, municipalities and
candidacies around a fact that carries the vote count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.columns import CONTEST
from votestar.operators.attribution import NUM, number_totals
from votestar.operators.dedup import latest_versions
from votestar.operators.dimensions import distinct_members, extract_dimension, lookup_keys
from votestar.operators.keys import assign_dense_ids
from votestar.plans.builder import GEOGRAPHY, GEOGRAPHY_DIMENSION_BUILD_SQL
from votestar.plans.quality import LATEST_EXTRACT_VERSIONS_SQL
from votestar.session import job_dir
from votestar.sources import read_candidates, read_votes
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension
from votestar.sqltext import VOTE_SUM, cols

FACT = "fact_votos_municipio"
_ELECTION = ("ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO")
ELECTION = Dimension("dim_eleicao", _ELECTION, "ID_DIM_ELEICAO", key=_ELECTION)
CANDIDACY = Dimension("dim_candidatura", (*CONTEST, NUM, "NUMERO_PARTIDO", "NOME_URNA_CANDIDATO"),
                      "ID_DIM_CANDIDATURA", key=(*CONTEST, NUM))


def build_municipal_mart(store: VersionedStore, votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Write the totals, then the three dimensions and the fact as one new
    version, and make them visible together.  Returns the stored fact."""
    version = store.new_version()
    totals = store.write(version, "totals", number_totals(latest_versions(votes, keep=["COD_MUN_TSE"]), ["COD_MUN_TSE"]))
    dims = {
        GEOGRAPHY: extract_dimension(votes, GEOGRAPHY),
        ELECTION: assign_dense_ids(distinct_members(totals, ELECTION.columns), list(ELECTION.columns)),
        CANDIDACY: assign_dense_ids(distinct_members(candidates, CANDIDACY.columns), list(CANDIDACY.columns)),
    }
    fact = totals
    for dim, members in dims.items():
        fact = lookup_keys(fact, store.write(version, dim.name, members), dim)
    store.write(version, FACT, fact.select(ELECTION.id_column, GEOGRAPHY.id_column, CANDIDACY.id_column, "SIGLA_UE", NUM,
                                           "QTDE_VOTOS"))
    store.commit(version, [*(dim.name for dim in dims), FACT])
    return store.read(FACT, version)


def municipal_vote_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the star schema of votes by municipality for all offices."""
    store = VersionedStore(spark, job_dir(spark, "municipal_mart", tables_dir))
    return build_municipal_mart(store, read_votes(spark, tables_dir), read_candidates(spark, tables_dir))


def _members_sql(dim: Dimension, source: str) -> str:
    return (f"SELECT row_number() OVER (ORDER BY {', '.join(f'{c} NULLS FIRST' for c in dim.columns)}) AS ID, * "
            f"FROM (SELECT DISTINCT {cols(dim.columns)} FROM {source})")


_KEYS = cols([*CONTEST, NUM])
MUNICIPAL_VOTE_MART_SQL = f"""
SELECT e.ID AS ID_DIM_ELEICAO, g.ID AS ID_DIM_MUNICIPIO, c.ID AS ID_DIM_CANDIDATURA, t.SIGLA_UE, t.{NUM}, t.QTDE_VOTOS
FROM (SELECT {_KEYS}, COD_MUN_TSE, {VOTE_SUM} AS QTDE_VOTOS FROM ({LATEST_EXTRACT_VERSIONS_SQL}) GROUP BY ALL) t
LEFT JOIN ({_members_sql(ELECTION, 'votacao_secao')}) e USING ({cols(_ELECTION)})
LEFT JOIN (SELECT COD_MUN_TSE, max(ID) AS ID FROM ({GEOGRAPHY_DIMENSION_BUILD_SQL}) GROUP BY ALL) g USING (COD_MUN_TSE)
LEFT JOIN (SELECT {_KEYS}, max(ID) AS ID FROM ({_members_sql(CANDIDACY, 'candidatos')}) GROUP BY ALL) c
USING ({_KEYS})"""
