"""Persons over time, and the repair of stored members with a broken number."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from votestar.columns import CONTEST
from votestar.functions import cpf_normalize, voter_number
from votestar.operators.attribution import with_person
from votestar.operators.dimensions import lookup_keys
from votestar.session import job_dir
from votestar.sources import read_candidates, read_stored_candidate_dim
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension
from votestar.sqltext import pad12

TITULO = "NUM_TITULO_ELEITORAL_CANDIDATO"
TRACKED = ["NUMERO_PARTIDO", "CODIGO_OCUPACAO", "COD_GRAU_INSTRUCAO", "CODIGO_ESTADO_CIVIL"]
BROKEN = "000000000nan"  # what an earlier load stored for a missing voter number


def attribute_history(candidates: DataFrame, tracked=TRACKED) -> DataFrame:
    """One row per person and period in which the ``tracked`` columns stayed the
    same.  A year's value is the greatest one of its rows, chosen per column.
    Rows are reduced to one per person and year before any window sees them."""
    years = (with_person(candidates).groupBy("_person", "ANO_ELEICAO")
             .agg(*[F.max(c).alias(c) for c in tracked]).withColumn("_now", F.struct(*tracked)))
    timeline = Window.partitionBy("_person").orderBy("ANO_ELEICAO")
    before = F.lag("_now").over(timeline)
    versions = (years.withColumn("_new", before.isNull() | ~F.col("_now").eqNullSafe(before)).where("_new"))
    return versions.select(
        F.col("_person").alias(TITULO), F.row_number().over(timeline).cast("int").alias("VERSAO"), *tracked,
        F.col("ANO_ELEICAO").alias("VALIDO_DE"), F.lead("ANO_ELEICAO").over(timeline).alias("VALIDO_ATE"))


def candidate_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person dimension with history: party, occupation, education and marital status."""
    return attribute_history(read_candidates(spark, tables_dir))


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, in upper case, with single spaces.  Spark's own
    functions can't decompose characters."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
        return " ".join(bare.upper().split())
    return names.map(plain)


def repair_members(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored members with ``SITUACAO``: a broken voter number is replaced where
    all rows with the member's two names hold exactly one number."""
    names = ["NOME_CANDIDATO", "NOME_URNA_CANDIDATO"]
    keys = [plain_name("NOME_CANDIDATO").alias("_name"), plain_name("NOME_URNA_CANDIDATO").alias("_ballot_name")]
    broken = F.col(TITULO).eqNullSafe(BROKEN)
    sources = (candidates.select(*names, TITULO).unionByName(stored.where(~broken).select(*names, TITULO))
               .select(*names, voter_number().alias("_number")).where(F.col("_number").isNotNull()).distinct())
    unique = (sources.select(*keys, "_number").dropna().groupBy("_name", "_ballot_name")
              .agg(F.min("_number").alias("ID"), F.max("_number").alias("_other"))
              .where(F.col("ID") == F.col("_other")).drop("_other"))
    person = Dimension("person", ("_name", "_ballot_name"), "_found", key=("_name", "_ballot_name"))
    keyed = stored.select("*", *keys)
    # Only broken members look for a number.
    keyed = keyed.withColumn("_name", F.when(broken, F.col("_name")))
    return lookup_keys(keyed, unique, person).select(
        "ID", *names, F.coalesce("_found", TITULO).alias(TITULO),
        F.when(~broken, "INTACTO").when(F.col("_found").isNotNull(), "REPARADO").otherwise("PENDENTE").alias("SITUACAO"))


def stored_dimension_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored candidate dimension.  The members left for manual
    review also get a table of their own, ``dim_candidato_pendente``."""
    store = VersionedStore(spark, job_dir(spark, "candidate_dim_repair", tables_dir))
    version = store.new_version()
    repaired = store.write(version, "dim_candidato", repair_members(
        read_stored_candidate_dim(spark, tables_dir), read_candidates(spark, tables_dir)))
    store.write(version, "dim_candidato_pendente", repaired.where(F.col("SITUACAO") == "PENDENTE"))
    store.commit(version, ["dim_candidato", "dim_candidato_pendente"])
    return store.read("dim_candidato", version)


def recover_voter_numbers(candidates: DataFrame) -> DataFrame:
    """Candidacies with ``ORIGEM``: one without a voter number takes the only number
    of the rows with its taxpayer number (``CPF``), or else of those with its name
    and date of birth (``NOME``), or none (``NENHUMA``).  ``ORIGEM`` is null for
    rows that have a number, which alone give one to others."""
    number, cpf = voter_number(), cpf_normalize("CPF_CANDIDATO")
    born = F.col("DATA_NASCIMENTO")
    keyed = candidates.select("*", number.alias("_number"), F.when(cpf.rlike(r"^[0-9]{11}\z"), cpf).alias("_cpf"),
                              plain_name("NOME_CANDIDATO").alias("_name"),
                              F.when(born.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), born).alias("_born"))
    known, lacking = keyed.where("_number IS NOT NULL"), keyed.where("_number IS NULL")
    for key, found in ((("_cpf",), "_by_cpf"), (("_name", "_born"), "_by_name")):
        only = (known.dropna(subset=list(key)).groupBy(*key).agg(F.min("_number").alias("ID"), F.max("_number").alias("_other"))
                .where(F.col("ID") == F.col("_other")).drop("_other"))
        lacking = lookup_keys(lacking, only, Dimension("numbers", key, found, key=key))
    origin = F.when(F.col("_by_cpf").isNotNull(), "CPF").when(F.col("_by_name").isNotNull(), "NOME").otherwise("NENHUMA")
    filled = lacking.withColumn(TITULO, F.coalesce("_by_cpf", "_by_name")).withColumn("ORIGEM", origin)
    return (known.withColumn("ORIGEM", F.lit(None).cast("string")).select(*candidates.columns, "ORIGEM")
            .unionByName(filled.select(*candidates.columns, "ORIGEM")))


def voter_number_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the candidate extract with recovered voter numbers, all rows kept, and
    return the rows that lacked one."""
    store = VersionedStore(spark, job_dir(spark, "recovered_candidates", tables_dir))
    version = store.new_version()
    rows = store.write(version, "candidatos", recover_voter_numbers(read_candidates(spark, tables_dir)))
    store.commit(version, ["candidatos"])
    return rows.where("ORIGEM IS NOT NULL").select(*CONTEST, "NUMERO_CANDIDATO", "NOME_CANDIDATO", "CPF_CANDIDATO", TITULO, "ORIGEM")


# Expected results in SQL ---------------------------------------------------

_VALUES = ", ".join(TRACKED)
CANDIDATE_ATTRIBUTE_HISTORY_SQL = f"""
WITH y AS (SELECT {pad12(TITULO)} AS p, ANO_ELEICAO AS y, {', '.join(f'max({c}) AS {c}' for c in TRACKED)}
           FROM candidatos WHERE regexp_full_match({TITULO}, '[0-9]+') GROUP BY 1, 2),
c AS (SELECT * FROM y WINDOW w AS (PARTITION BY p ORDER BY y) QUALIFY row_number() OVER w = 1 OR
      {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in TRACKED)})
SELECT p AS {TITULO}, CAST(row_number() OVER w AS INTEGER) AS VERSAO, {_VALUES}, y AS VALIDO_DE,
       lead(y) OVER w AS VALIDO_ATE FROM c WINDOW w AS (PARTITION BY p ORDER BY y)"""


def _plain_sql(name: str) -> str:
    return f"trim(regexp_replace(upper(strip_accents({name})), '\\s+', ' ', 'g'))"


_TWO = f"{_plain_sql('NOME_CANDIDATO')} AS a, {_plain_sql('NOME_URNA_CANDIDATO')} AS b"
STORED_DIMENSION_REPAIR_SQL = f"""
WITH s AS (SELECT {_TWO}, {pad12(TITULO)} AS n FROM (
             SELECT NOME_CANDIDATO, NOME_URNA_CANDIDATO, {TITULO} FROM candidatos UNION ALL
             SELECT NOME_CANDIDATO, NOME_URNA_CANDIDATO, {TITULO} FROM dim_candidato_salva)
           WHERE regexp_full_match({TITULO}, '[0-9]+')),
u AS (SELECT a, b, min(n) AS n FROM s GROUP BY a, b HAVING count(DISTINCT n) = 1)
SELECT ID, NOME_CANDIDATO, NOME_URNA_CANDIDATO, COALESCE(n, {TITULO}) AS {TITULO},
       CASE WHEN {TITULO} <> '{BROKEN}' THEN 'INTACTO' WHEN n IS NULL THEN 'PENDENTE' ELSE 'REPARADO' END AS SITUACAO
FROM (SELECT *, {_TWO} FROM dim_candidato_salva) d
LEFT JOIN u ON u.a = d.a AND u.b = d.b AND {TITULO} = '{BROKEN}'"""

VOTER_NUMBER_RECOVERY_SQL = f"""
WITH k AS (SELECT *, CASE WHEN regexp_full_match({TITULO}, '[0-9]+') THEN {pad12(TITULO)} END AS n,
                  regexp_extract(regexp_replace(CPF_CANDIDATO, '[.\\-\\s]', '', 'g'), '^[0-9]{{11}}$') AS c,
                  {_plain_sql('NOME_CANDIDATO')} AS a, regexp_extract(DATA_NASCIMENTO, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AS b
           FROM candidatos),
u AS (SELECT c, min(n) AS n FROM k WHERE c <> '' GROUP BY c HAVING count(DISTINCT n) = 1),
w AS (SELECT a, b, min(n) AS n FROM k WHERE b <> '' GROUP BY a, b HAVING count(DISTINCT n) = 1)
SELECT {', '.join(f'k.{c}' for c in CONTEST)}, NUMERO_CANDIDATO, NOME_CANDIDATO, CPF_CANDIDATO, COALESCE(u.n, w.n) AS {TITULO},
       CASE WHEN u.n IS NOT NULL THEN 'CPF' WHEN w.n IS NOT NULL THEN 'NOME' ELSE 'NENHUMA' END AS ORIGEM
FROM k LEFT JOIN u ON k.c = u.c LEFT JOIN w ON k.a = w.a AND k.b = w.b WHERE k.n IS NULL"""
