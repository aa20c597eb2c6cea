"""Party results as a star schema: contests, parties and coalitions around a fact
with votes, candidacies and elected candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.columns import CONTEST, ELECTED_CODES
from votestar.operators.attribution import NUM, elected_flag, number_totals, party_totals
from votestar.operators.dedup import latest_versions
from votestar.operators.dimensions import extract_dimensions, lookup_keys
from votestar.plans.builder import PARTY
from votestar.plans.results import LATEST_VOTES_BY_PARTY_SQL
from votestar.session import checkpoint_dir, job_dir
from votestar.sources import read_candidates, read_coalitions, read_votes
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension
from votestar.sqltext import cols

FACT = "fact_partidos"
RACE = Dimension("dim_disputa", ("ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE"), "ID_DIM_DISPUTA", key=tuple(CONTEST))
COALITION = Dimension("dim_coligacao", ("SEQUENCIAL_COLIGACAO", "TIPO_LEGENDA", "SIGLA_COLIGACAO", "NOME_COLIGACAO",
                                        "COMPOSICAO_COLIGACAO"), "ID_DIM_COLIGACAO")
DIMENSIONS = (RACE, PARTY, COALITION)
MEASURES = ["QTDE_VOTOS", "CANDIDATURAS", "ELEITOS"]


def party_results(votes: DataFrame, candidates: DataFrame, coalitions: DataFrame) -> DataFrame:
    """One row per contest and party that takes part, with its coalition (the
    smallest code, if it has several) and its results."""
    keys = [*CONTEST, "NUMERO_PARTIDO"]
    parties = coalitions.groupBy(*keys).agg(F.min("SEQUENCIAL_COLIGACAO").alias("SEQUENCIAL_COLIGACAO"))
    counted = party_totals(number_totals(latest_versions(votes, keep=[])), candidates)
    standing = (candidates.groupBy(*keys, NUM).agg(F.max(elected_flag()).alias("_elected"))
                .groupBy(*keys).agg(F.count(NUM).alias("CANDIDATURAS"), F.count_if("_elected").alias("ELEITOS")))
    return parties.join(counted, keys, "left").join(standing, keys, "left").fillna(0, MEASURES)


def build_party_mart(store: VersionedStore, votes: DataFrame, candidates: DataFrame, coalitions: DataFrame) -> DataFrame:
    """Write the three dimensions and the fact as one new version, which becomes
    visible whole and replaces the one before.  Returns the stored fact."""
    checkpoint_dir(store.spark)
    version = store.new_version()
    members = extract_dimensions(coalitions, DIMENSIONS)
    fact = party_results(votes, candidates, coalitions)
    for dim in DIMENSIONS:
        fact = lookup_keys(fact, store.write(version, dim.name, members[dim.name]), dim)
    fact = store.write(version, FACT, fact.select(*(dim.id_column for dim in DIMENSIONS), *MEASURES))
    store.commit(version, [*(dim.name for dim in DIMENSIONS), FACT])
    return fact


def party_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the star schema of party results from all three extracts."""
    store = VersionedStore(spark, job_dir(spark, "party_mart", tables_dir))
    return build_party_mart(store, read_votes(spark, tables_dir), read_candidates(spark, tables_dir),
                            read_coalitions(spark, tables_dir))


def _ids_sql(dim: Dimension) -> str:
    key, columns = cols(dim.key), cols(dim.columns)
    return (f"(SELECT {key}, max(ID) AS ID FROM (SELECT *, row_number() OVER (ORDER BY "
            f"{', '.join(f'{c} NULLS FIRST' for c in dim.columns)}) AS ID FROM (SELECT DISTINCT {columns} FROM legendas)) GROUP BY {key})")


_K = cols([*CONTEST, "NUMERO_PARTIDO"])
PARTY_MART_BUILD_SQL = f"""
SELECT d.ID AS ID_DIM_DISPUTA, p.ID AS ID_DIM_PARTIDO, c.ID AS ID_DIM_COLIGACAO, COALESCE(v.QTDE_VOTOS, 0) AS QTDE_VOTOS,
       COALESCE(n.CANDIDATURAS, 0) AS CANDIDATURAS, COALESCE(n.ELEITOS, 0) AS ELEITOS
FROM (SELECT {_K}, min(SEQUENCIAL_COLIGACAO) AS SEQUENCIAL_COLIGACAO FROM legendas GROUP BY ALL) l
LEFT JOIN {_ids_sql(RACE)} d USING ({cols(CONTEST)})
LEFT JOIN {_ids_sql(PARTY)} p USING (NUMERO_PARTIDO)
LEFT JOIN {_ids_sql(COALITION)} c USING (SEQUENCIAL_COLIGACAO)
LEFT JOIN ({LATEST_VOTES_BY_PARTY_SQL}) v USING ({_K})
LEFT JOIN (SELECT {_K}, count(DISTINCT {NUM}) AS CANDIDATURAS, count(DISTINCT CASE WHEN COD_SIT_TOT_TURNO IN
           ({', '.join(f"'{c}'" for c in ELECTED_CODES)}) THEN {NUM} END) AS ELEITOS FROM candidatos GROUP BY ALL) n USING ({_K})"""
