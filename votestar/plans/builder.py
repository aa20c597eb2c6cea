"""The generic star-schema builder applied to the extracts.

These jobs exercise the dimension operators one by one on real tables:
distinct members, dense numbering, per-key maxima, stacking batches and
surrogate-key lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.columns import CANDIDATE_COLUMNS, CANDIDATE_DIM_COLUMNS
from votestar.functions import zero_pad
from votestar.operators.dimensions import distinct_members, extract_dimension, lookup_keys, max_per_key
from votestar.operators.keys import assign_dense_ids
from votestar.sources import read_candidates, read_coalitions, read_stored_candidate_dim, read_votes
from votestar.spec import Dimension
from votestar.sqltext import cols, pad12

TITULO = "NUM_TITULO_ELEITORAL_CANDIDATO"

GEOGRAPHY = Dimension(
    "dim_municipio",
    ("COD_MUN_TSE", "COD_MUN_IBGE", "NOME_MUNICIPIO", "CODIGO_MICRO", "NOME_MICRO", "CODIGO_MESO",
     "NOME_MESO", "UF", "NOME_UF", "CODIGO_MACRO", "NOME_MACRO"),
    "ID_DIM_MUNICIPIO", key=("COD_MUN_TSE",))

PARTY = Dimension("dim_partido", ("NUMERO_PARTIDO", "SIGLA_PARTIDO", "NOME_PARTIDO"), "ID_DIM_PARTIDO",
                  key=("NUMERO_PARTIDO",))

STORED_CANDIDATE = Dimension("dim_candidato", tuple(CANDIDATE_DIM_COLUMNS), "ID_DIM_CANDIDATO", key=(TITULO,))


def geography_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality dimension from the vote extract, numbered by municipality code."""
    return extract_dimension(read_votes(spark, tables_dir), GEOGRAPHY)


def dimension_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party dimension from the coalition extract: distinct, sorted, numbered."""
    return extract_dimension(read_coalitions(spark, tables_dir), PARTY)


def dimension_members_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct candidate-dimension tuples of the candidate extract, as they stand."""
    return distinct_members(read_candidates(spark, tables_dir), CANDIDATE_DIM_COLUMNS)


def dimension_max_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored candidate dimension reduced to one row per voter number,
    each column's maximum taken independently (IDs as numbers)."""
    stored = read_stored_candidate_dim(spark, tables_dir)
    return max_per_key(stored, TITULO, ["ID", "NOME_CANDIDATO", "NOME_URNA_CANDIDATO"])


def dimension_batch_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members stacked with the new extract's member columns by name,
    keeping duplicates; new rows carry a null ID."""
    stored = read_stored_candidate_dim(spark, tables_dir)
    new = read_candidates(spark, tables_dir).select(*CANDIDATE_DIM_COLUMNS)
    return stored.unionByName(new, allowMissingColumns=True).select("ID", *CANDIDATE_DIM_COLUMNS)


def surrogate_id_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidacy row numbered densely by voter number, then the other
    columns in extract order; independent of how the input is split."""
    cands = read_candidates(spark, tables_dir)
    order = [TITULO] + [c for c in CANDIDATE_COLUMNS if c != TITULO]
    return assign_dense_ids(cands, order).select("ID", *CANDIDATE_COLUMNS)


def surrogate_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidacy row with the stored candidate dimension's key for its
    zero-padded voter number (greatest ID if several), every row kept."""
    cands = read_candidates(spark, tables_dir)
    stored = read_stored_candidate_dim(spark, tables_dir)
    keyed = cands.withColumn("_titulo", zero_pad(TITULO))
    dim = stored.select("ID", F.col(TITULO).alias("_titulo"))
    spec = Dimension("dim_candidato", ("_titulo",), "ID_DIM_CANDIDATO", key=("_titulo",))
    return lookup_keys(keyed, dim, spec).select(*CANDIDATE_COLUMNS, "ID_DIM_CANDIDATO")


def _numbered_sql(columns, order, source: str, notnull: str) -> str:
    o = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {o}) AS BIGINT) AS ID, {cols(columns)} "
            f"FROM (SELECT DISTINCT {cols(columns)} FROM {source} WHERE {notnull})")


GEOGRAPHY_DIMENSION_BUILD_SQL = _numbered_sql(GEOGRAPHY.columns, GEOGRAPHY.order, "votacao_secao",
                                              "COD_MUN_TSE IS NOT NULL")
DIMENSION_EXTRACT_SQL = _numbered_sql(PARTY.columns, PARTY.order, "legendas", "NUMERO_PARTIDO IS NOT NULL")
DIMENSION_MEMBERS_DISTINCT_SQL = f"SELECT DISTINCT {cols(CANDIDATE_DIM_COLUMNS)} FROM candidatos"
DIMENSION_MAX_PER_KEY_SQL = (f"SELECT {TITULO}, max(ID) AS ID, max(NOME_CANDIDATO) AS NOME_CANDIDATO, "
                             f"max(NOME_URNA_CANDIDATO) AS NOME_URNA_CANDIDATO FROM dim_candidato_salva "
                             f"WHERE {TITULO} IS NOT NULL GROUP BY {TITULO}")
DIMENSION_BATCH_UNION_SQL = (f"SELECT ID, {cols(CANDIDATE_DIM_COLUMNS)} FROM dim_candidato_salva UNION ALL "
                             f"SELECT CAST(NULL AS BIGINT), {cols(CANDIDATE_DIM_COLUMNS)} FROM candidatos")
SURROGATE_ID_ASSIGNMENT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in [TITULO] + [c for c in CANDIDATE_COLUMNS if c != TITULO])
    + f") AS BIGINT) AS ID, {cols(CANDIDATE_COLUMNS)} FROM candidatos")
SURROGATE_KEY_LOOKUP_SQL = (
    f"SELECT {cols(CANDIDATE_COLUMNS, 'c.')}, d.ID AS ID_DIM_CANDIDATO FROM candidatos c LEFT JOIN "
    f"(SELECT {TITULO}, max(ID) AS ID FROM dim_candidato_salva GROUP BY {TITULO}) d "
    f"ON {pad12('c.' + TITULO)} = d.{TITULO}")
