"""The candidate extract's code lists as numbered dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.operators.dimensions import extract_dimensions
from votestar.session import job_dir
from votestar.sources import read_candidates
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension

# Code columns of the candidate extract and the descriptions that go with them.
CODE_LISTS = {
    "CODIGO_CARGO": "DESCRICAO_CARGO",
    "NUMERO_PARTIDO": "SIGLA_PARTIDO",
    "COD_SITUACAO_CANDIDATURA": "DES_SITUACAO_CANDIDATURA",
    "CODIGO_OCUPACAO": "DESCRICAO_OCUPACAO",
    "CODIGO_SEXO": "DESCRICAO_SEXO",
    "COD_GRAU_INSTRUCAO": "DESCRICAO_GRAU_INSTRUCAO",
    "CODIGO_ESTADO_CIVIL": "DESCRICAO_ESTADO_CIVIL",
    "CODIGO_COR_RACA": "DESCRICAO_COR_RACA",
    "CODIGO_NACIONALIDADE": "DESCRICAO_NACIONALIDADE",
    "COD_SIT_TOT_TURNO": "DESC_SIT_TOT_TURNO",
}


def code_dimensions(candidates: DataFrame) -> dict[str, DataFrame]:
    """A dimension for each code list, by code column: its pairs of code and
    description, the years in which they were in use, and their rows."""
    dims = [Dimension(code, (code, name), f"ID_{code}") for code, name in CODE_LISTS.items()]
    return extract_dimensions(candidates, dims, {
        "PRIMEIRO_ANO": F.min("ANO_ELEICAO"), "ULTIMO_ANO": F.max("ANO_ELEICAO"), "LINHAS": F.count(F.lit(1))})


def candidate_codebook_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all code lists of the candidate extract, each as a dimension of its
    own, and return them below each other."""
    store = VersionedStore(spark, job_dir(spark, "codebook", tables_dir))
    version = store.new_version()
    stored = {code: store.write(version, f"dim_{code.lower()}", dim)
              for code, dim in code_dimensions(read_candidates(spark, tables_dir)).items()}
    store.commit(version, [f"dim_{code.lower()}" for code in stored])
    return reduce(DataFrame.unionByName, [
        dim.select(F.lit(code).alias("LISTA"), "ID", F.col(code).alias("CODIGO"), F.col(CODE_LISTS[code]).alias("DESCRICAO"),
                   "PRIMEIRO_ANO", "ULTIMO_ANO", "LINHAS") for code, dim in stored.items()])


CANDIDATE_CODEBOOK_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{code}' AS LISTA, row_number() OVER (ORDER BY {code}, {name} NULLS FIRST) AS ID, {code} AS CODIGO, "
    f"{name} AS DESCRICAO, min(ANO_ELEICAO) AS PRIMEIRO_ANO, max(ANO_ELEICAO) AS ULTIMO_ANO, count(*) AS LINHAS "
    f"FROM candidatos WHERE {code} IS NOT NULL GROUP BY {code}, {name}" for code, name in CODE_LISTS.items())
