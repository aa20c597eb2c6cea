"""Checks of whole contests: whether their extracts are complete, and whether the
official outcome agrees with the section votes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votestar.calendar import MAJORITARIAN_OFFICES
from votestar.columns import CONTEST
from votestar.operators.attribution import NUM, elected_flag, number_totals
from votestar.operators.dedup import latest_versions
from votestar.plans.results import allocated_seats, first_round_proportional
from votestar.session import checkpoint_dir
from votestar.sources import read_candidates, read_coalitions, read_electorate, read_votes
from votestar.sqltext import cols

SECTION = ["UF", "COD_MUN_TSE", "NUM_ZONA", "NUM_SECAO"]
NATIONAL = "BR"


def outcome_audit(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidacies that were declared elected or would be by their votes.

    In majoritarian contests the most voted win, as many as were declared; in the
    first round of proportional ones, each party's most voted, as many as it has
    seats."""
    checkpoint_dir(votes.sparkSession)
    totals = number_totals(latest_versions(votes, keep=[])).checkpoint(eager=True)
    seats = allocated_seats(totals, candidates).select(
        "ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", F.col("NUMERO_PARTIDO").alias("_party"), "CADEIRAS")
    proportional = first_round_proportional()
    standing = (candidates.groupBy(*CONTEST, NUM)
                .agg(F.max(elected_flag()).alias("OFICIAL"), F.min("NUMERO_PARTIDO").alias("_party"))
                .join(totals, [*CONTEST, NUM], "left").fillna(0, ["QTDE_VOTOS"])
                .join(seats, ["ANO_ELEICAO", "CODIGO_CARGO", "SIGLA_UE", "_party"], "left"))
    race = Window.partitionBy(*CONTEST, F.when(proportional, F.col("_party")))
    place = F.row_number().over(race.orderBy(F.col("QTDE_VOTOS").desc(), NUM))
    places = (F.when(proportional, F.col("CADEIRAS"))
              .when(F.col("CODIGO_CARGO").isin([str(o) for o in MAJORITARIAN_OFFICES]), F.count_if("OFICIAL").over(race)))
    return (standing.withColumn("PELOS_VOTOS", F.coalesce((place <= places) & (F.col("QTDE_VOTOS") > 0), F.lit(False)))
            .where("OFICIAL OR PELOS_VOTOS").select(*CONTEST, NUM, "QTDE_VOTOS", "OFICIAL", "PELOS_VOTOS"))


def official_outcome_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was declared elected in every contest, and who would be by votes."""
    return outcome_audit(read_votes(spark, tables_dir), read_candidates(spark, tables_dir))


def coverage(votes: DataFrame, candidates: DataFrame, coalitions: DataFrame, electorate: DataFrame) -> DataFrame:
    """One row per contest found in votes, candidacies or parties: its expected
    polling sections, those without votes, those that aren't registered, and the
    numbers of candidacies and parties."""
    registered = electorate.select("ANO_ELEICAO", *SECTION).distinct()
    units = F.array_distinct(F.array(F.lit(NATIONAL), F.col("UF"), F.col("COD_MUN_TSE")))
    expected = (registered.select("ANO_ELEICAO", F.explode(units).alias("SIGLA_UE"))
                .groupBy("ANO_ELEICAO", "SIGLA_UE").agg(F.count(F.lit(1)).alias("SECOES_ESPERADAS")))
    inside = (F.col("SIGLA_UE") == NATIONAL) | F.col("SIGLA_UE").isin(F.col("UF"), F.col("COD_MUN_TSE"))
    voted = (votes.select(*CONTEST, *SECTION).distinct()
             .join(registered.withColumn("_known", F.lit(True)), ["ANO_ELEICAO", *SECTION], "left")
             .groupBy(*CONTEST).agg(F.count(F.lit(1)).alias("_voted"), F.count_if(F.col("_known") & inside).alias("_known")))
    numbers = candidates.groupBy(*CONTEST).agg(F.countDistinct(NUM).alias("CANDIDATURAS"))
    parties = coalitions.groupBy(*CONTEST).agg(F.countDistinct("NUMERO_PARTIDO").alias("PARTIDOS"))
    found = reduce(lambda a, b: a.join(b, CONTEST, "full"), [voted, numbers, parties])
    counts = ["SECOES_ESPERADAS", "_voted", "_known", "CANDIDATURAS", "PARTIDOS"]
    found = found.join(expected, ["ANO_ELEICAO", "SIGLA_UE"], "left").fillna(0, counts)
    silent, unknown = F.col("SECOES_ESPERADAS") - F.col("_known"), F.col("_voted") - F.col("_known")
    whole = (silent == 0) & reduce(lambda a, b: a & b, [F.col(c) > 0 for c in ("SECOES_ESPERADAS", "CANDIDATURAS", "PARTIDOS")])
    return found.select(*CONTEST, "SECOES_ESPERADAS", silent.alias("SECOES_SEM_VOTOS"), unknown.alias("SECOES_SEM_CADASTRO"),
                        "CANDIDATURAS", "PARTIDOS", whole.alias("COMPLETA"))


def extract_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each contest was delivered in full, before a load relies on it."""
    return coverage(read_votes(spark, tables_dir), read_candidates(spark, tables_dir), read_coalitions(spark, tables_dir),
                    read_electorate(spark, tables_dir))


_C, _S = cols(CONTEST), cols(SECTION)
EXTRACT_COVERAGE_CHECK_SQL = f"""
WITH k AS (SELECT {_C} FROM votacao_secao UNION SELECT {_C} FROM candidatos UNION SELECT {_C} FROM legendas),
e AS (SELECT DISTINCT {_C}, {cols(SECTION, 'r.')} FROM k JOIN (SELECT DISTINCT ANO_ELEICAO, {_S} FROM eleitorado_secao) r
      USING (ANO_ELEICAO) WHERE SIGLA_UE IN ('BR', r.UF, r.COD_MUN_TSE)),
v AS (SELECT DISTINCT {_C}, {_S} FROM votacao_secao),
n AS (SELECT {_C}, (SELECT count(*) FROM e WHERE {' AND '.join(f'e.{c} = k.{c}' for c in CONTEST)}) AS SECOES_ESPERADAS,
      (SELECT count(*) FROM (SELECT * FROM e EXCEPT SELECT * FROM v) x WHERE {' AND '.join(f'x.{c} = k.{c}' for c in CONTEST)})
      AS SECOES_SEM_VOTOS,
      (SELECT count(*) FROM (SELECT * FROM v EXCEPT SELECT * FROM e) x WHERE {' AND '.join(f'x.{c} = k.{c}' for c in CONTEST)})
      AS SECOES_SEM_CADASTRO,
      (SELECT count(DISTINCT {NUM}) FROM candidatos x WHERE {' AND '.join(f'x.{c} = k.{c}' for c in CONTEST)}) AS CANDIDATURAS,
      (SELECT count(DISTINCT NUMERO_PARTIDO) FROM legendas x WHERE {' AND '.join(f'x.{c} = k.{c}' for c in CONTEST)}) AS PARTIDOS
      FROM k)
SELECT *, SECOES_ESPERADAS > 0 AND CANDIDATURAS > 0 AND PARTIDOS > 0 AND SECOES_SEM_VOTOS = 0 AS COMPLETA FROM n"""
